WITH named AS (
    SELECT DISTINCT ON (idProveedor) idProveedor, nombre_empresa, TRUE AS is_registered
    FROM providers
    ORDER BY idProveedor, id NULLS FIRST, nombre_empresa NULLS FIRST
),
listed AS (SELECT idProveedor, count(*) AS listed_services FROM services GROUP BY ALL),
booked AS (
    SELECT idProveedor, serviceName, bookings.estado, _idTurista,
           count(*) OVER (PARTITION BY idProveedor, serviceName) AS with_name
    FROM services JOIN bookings ON _idServicio = serviceid
),
booking_lists AS (
    SELECT idProveedor,
           count(*) AS total_reservas,
           count(DISTINCT [serviceName]) AS service_names,
           count(DISTINCT [estado]) AS states,
           first(serviceName ORDER BY with_name DESC, serviceName NULLS LAST) AS top_service
    FROM booked GROUP BY ALL
),
guest_lists AS (
    SELECT idProveedor,
           count(DISTINCT [genero]) AS genders,
           count(DISTINCT [pais]) AS countries,
           count(DISTINCT [estadoCivil]) AS marital_statuses
    FROM booked JOIN tourists ON idTurista = _idTurista GROUP BY ALL
)
SELECT idProveedor,
       if(is_registered, nombre_empresa, 'Sin nombre') AS nombre_empresa,
       coalesce(listed_services, 0) AS listed_services,
       coalesce(total_reservas, 0) AS total_reservas,
       coalesce(service_names, 0) AS service_names,
       coalesce(states, 0) AS states,
       coalesce(genders, 0) AS genders,
       coalesce(countries, 0) AS countries,
       coalesce(marital_statuses, 0) AS marital_statuses,
       top_service
FROM (SELECT idProveedor FROM providers UNION SELECT idProveedor FROM services)
LEFT JOIN named USING (idProveedor)
LEFT JOIN listed USING (idProveedor)
LEFT JOIN booking_lists USING (idProveedor)
LEFT JOIN guest_lists USING (idProveedor)
WHERE idProveedor <> 0
