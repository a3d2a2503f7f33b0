WITH patches AS (SELECT DISTINCT * FROM service_patches),
matched AS (
    SELECT *,
           greatest(
               (SELECT count(*) FROM services WHERE serviceid = p.serviceid),
               EXISTS (FROM patches WHERE serviceid = p.serviceid AND seq < p.seq)::BIGINT
           ) AS rows_matched
    FROM patches AS p
)
SELECT seq,
       serviceid,
       CASE
           WHEN serviceid IS NULL THEN 'append'
           WHEN rows_matched = 0 THEN 'insert'
           WHEN idProveedor IS NULL AND serviceName IS NULL AND estado IS NULL THEN 'noop'
           ELSE 'update'
       END AS outcome,
       rows_matched
FROM matched
