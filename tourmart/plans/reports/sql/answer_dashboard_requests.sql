WITH asked AS (
    SELECT request_id,
           try_cast(regexp_extract(idProveedor, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS number
    FROM report_requests
    WHERE route = '/api/dashboard-proveedor'
),
named AS (
    SELECT DISTINCT ON (idProveedor) idProveedor, nombre_empresa
    FROM providers
    ORDER BY idProveedor, id NULLS FIRST, nombre_empresa NULLS FIRST
)
SELECT request_id,
       200 AS status,
       NULL AS error,
       if(named.idProveedor IS NULL, 'Sin nombre', nombre_empresa) AS nombre_empresa,
       count(services.idProveedor) AS total_servicios,
       count(*) FILTER (estado = 1) AS activos,
       count(*) FILTER (estado = 0) AS inactivos
FROM asked
LEFT JOIN named ON named.idProveedor = number
LEFT JOIN services ON services.idProveedor = number
WHERE number <> 0
GROUP BY ALL
UNION ALL
SELECT request_id, 400, 'idProveedor es requerido', NULL, NULL, NULL, NULL
FROM asked
WHERE number IS NULL OR number = 0
