WITH largest AS (
    SELECT idProveedor FROM services WHERE idProveedor <> 0
    GROUP BY idProveedor ORDER BY count(*) DESC, idProveedor LIMIT 1
),
named AS (
    SELECT if(providers.idProveedor IS NULL, 'Sin nombre', nombre_empresa) AS company
    FROM largest LEFT JOIN providers ON providers.idProveedor = largest.idProveedor
    ORDER BY id NULLS FIRST, nombre_empresa NULLS FIRST LIMIT 1
),
own AS (SELECT * FROM services JOIN largest USING (idProveedor)),
booked AS (
    SELECT serviceName, bookings.estado, _idTurista
    FROM own JOIN bookings ON _idServicio = serviceid
),
guests AS (SELECT * FROM booked JOIN tourists ON idTurista = _idTurista)
SELECT 'provider_service_list' AS report, id AS service_row, serviceName AS label,
       'estado' AS measure, estado::BIGINT AS amount
FROM own
UNION ALL
SELECT 'provider_dashboard', NULL, company, 'total_servicios', (SELECT count(*) FROM own) FROM named
UNION ALL
SELECT 'provider_dashboard', NULL, company, 'activos', (SELECT count(*) FROM own WHERE estado = 1)
FROM named
UNION ALL
SELECT 'provider_dashboard', NULL, company, 'inactivos', (SELECT count(*) FROM own WHERE estado = 0)
FROM named
UNION ALL
SELECT 'provider_service_count', NULL, NULL, 'total_servicios', (SELECT count(*) FROM own)
FROM named
UNION ALL
SELECT 'provider_booking_count', NULL, NULL, 'total_reservas', (SELECT count(*) FROM booked)
FROM named
UNION ALL
SELECT 'provider_bookings_by_service', NULL, serviceName, 'total_reservas', count(*)
FROM booked GROUP BY ALL
UNION ALL
SELECT 'provider_bookings_by_status', NULL, estado, 'total', count(*) FROM booked GROUP BY ALL
UNION ALL
SELECT 'provider_bookings_by_gender', NULL, genero, 'total', count(*) FROM guests GROUP BY ALL
UNION ALL
SELECT 'provider_bookings_by_nationality', NULL, pais, 'total', count(*) FROM guests GROUP BY ALL
UNION ALL
SELECT 'provider_bookings_by_marital_status', NULL, estadoCivil, 'total', count(*)
FROM guests GROUP BY ALL
