SELECT named.serviceid, count(services.serviceid) AS stored_rows
FROM (SELECT DISTINCT serviceid FROM service_patches WHERE serviceid IS NOT NULL) AS named
LEFT JOIN services ON services.serviceid = named.serviceid
GROUP BY ALL
