WITH states AS (
    SELECT serviceid,
           seq,
           {
               'idProveedor': last_value(idProveedor IGNORE NULLS) OVER so_far,
               'serviceName': last_value(serviceName IGNORE NULLS) OVER so_far,
               'estado': last_value(estado IGNORE NULLS) OVER so_far
           } AS state
    FROM (SELECT DISTINCT * FROM service_patches WHERE serviceid IS NOT NULL)
    WINDOW so_far AS (PARTITION BY serviceid ORDER BY seq)
),
versions AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY serviceid ORDER BY seq)
)
SELECT serviceid,
       (row_number() OVER in_order)::INTEGER AS version_no,
       state.*,
       seq AS from_seq,
       lead(seq) OVER in_order AS to_seq
FROM versions
WINDOW in_order AS (PARTITION BY serviceid ORDER BY seq)
