SELECT nombre_empresa, count(*) AS total
FROM services
JOIN providers ON providers.id = services.idProveedor
WHERE estado = 1
GROUP BY ALL
ORDER BY total DESC, nombre_empresa NULLS LAST
LIMIT 5
