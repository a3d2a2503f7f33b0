WITH parsed AS (
    SELECT request_id,
           idProveedor,
           try_cast(regexp_extract(idProveedor, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS number
    FROM report_requests
    WHERE route = '/api/dashboard-proveedor' OR starts_with(route, '/api/proveedor/')
)
SELECT request_id,
       CASE WHEN number <> 0 THEN 200 ELSE 400 END AS status,
       CASE
           WHEN idProveedor IS NULL THEN 'missing'
           WHEN number IS NULL THEN 'not_integer'
           WHEN number = 0 THEN 'zero'
       END AS reason,
       nullif(number, 0) AS provider_id
FROM parsed
