WITH parsed AS (
    SELECT route,
           make_timestamp(epoch_us(requested_at))::DATE AS day,
           route = '/api/dashboard-proveedor' OR starts_with(route, '/api/proveedor/') AS needs_id,
           try_cast(regexp_extract(idProveedor, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS number
    FROM report_requests
)
SELECT route,
       day,
       count(*) AS requests,
       count(*) FILTER (needs_id AND coalesce(number, 0) = 0) AS refused,
       count(DISTINCT number) FILTER (needs_id AND number <> 0) AS providers
FROM parsed
GROUP BY ALL
