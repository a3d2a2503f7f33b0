SELECT 'Todos' AS nombre_empresa,
       count(*) AS total_servicios,
       count(*) FILTER (estado = 1) AS activos,
       count(*) FILTER (estado = 0) AS inactivos
FROM services
