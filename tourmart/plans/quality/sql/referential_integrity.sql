WITH children AS (
    SELECT 'booking_service' AS link_name, _idServicio AS value,
           (SELECT count(*) FROM services WHERE serviceid = _idServicio) AS parents
    FROM bookings
    UNION ALL
    SELECT 'booking_tourist', _idTurista,
           (SELECT count(*) FROM tourists WHERE idTurista = _idTurista)
    FROM bookings
    UNION ALL
    SELECT 'service_provider_row', idProveedor,
           (SELECT count(*) FROM providers WHERE providers.id = services.idProveedor)
    FROM services
    UNION ALL
    SELECT 'service_provider', idProveedor,
           (SELECT count(*) FROM providers WHERE providers.idProveedor = services.idProveedor)
    FROM services
),
links (link_name) AS (
    VALUES ('booking_service'), ('booking_tourist'), ('service_provider_row'), ('service_provider')
)
SELECT link_name,
       count(parents) FILTER (value IS NULL) AS null_rows,
       count(value) FILTER (parents = 0) AS orphan_rows,
       count(value) FILTER (parents = 1) AS matched_rows,
       count(value) FILTER (parents > 1) AS ambiguous_rows,
       count(DISTINCT value) FILTER (parents = 0) AS orphan_values
FROM links
LEFT JOIN children USING (link_name)
GROUP BY ALL
