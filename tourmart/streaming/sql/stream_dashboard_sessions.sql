WITH parsed AS (
    SELECT request_id,
           route,
           make_timestamp(epoch_us(requested_at)) AS moment,
           try_cast(regexp_extract(idProveedor, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
               AS provider_id
    FROM report_requests
    WHERE route = '/api/dashboard-proveedor' OR starts_with(route, '/api/proveedor/')
),
paused AS (
    SELECT *,
           moment - INTERVAL 30 MINUTES
               > lag(moment) OVER (PARTITION BY provider_id ORDER BY moment) AS after_pause
    FROM parsed
    WHERE provider_id <> 0
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY provider_id ORDER BY moment) AS visit
    FROM paused
)
SELECT provider_id,
       min(moment) AS started_at,
       max(moment) AS ended_at,
       count(*) AS requests,
       count(DISTINCT route) AS routes
FROM numbered
GROUP BY provider_id, visit
