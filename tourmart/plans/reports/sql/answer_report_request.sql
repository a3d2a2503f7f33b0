WITH routes(route, report) AS (
    VALUES ('/api/dashboard-proveedor', 'provider_dashboard'),
           ('/api/proveedor/total-servicios', 'provider_service_count'),
           ('/api/proveedor/lista-servicios', 'provider_service_list'),
           ('/api/proveedor/total-reservas', 'provider_booking_count'),
           ('/api/proveedor/reservas-por-servicio', 'provider_bookings_by_service'),
           ('/api/proveedor/reservas-por-estado', 'provider_bookings_by_status'),
           ('/api/proveedor/reservas-por-genero', 'provider_bookings_by_gender'),
           ('/api/proveedor/reservas-por-nacionalidad', 'provider_bookings_by_nationality'),
           ('/api/proveedor/reservas-por-estado-civil', 'provider_bookings_by_marital_status')
),
parsed AS (
    SELECT request_id,
           report,
           nullif(try_cast(regexp_extract(idProveedor, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT), 0)
               AS asked
    FROM report_requests JOIN routes USING (route)
),
latest AS (
    SELECT * FROM parsed
    QUALIFY request_id = max(request_id) OVER (PARTITION BY report, asked IS NULL)
),
own AS (SELECT * FROM latest JOIN services ON idProveedor = asked),
booked AS (
    SELECT request_id, report, serviceName, bookings.estado, _idTurista
    FROM own JOIN bookings ON _idServicio = serviceid
),
guests AS (SELECT * FROM booked JOIN tourists ON idTurista = _idTurista),
totals AS (
    SELECT request_id,
           report,
           (
               SELECT if(count(*) = 0, 'Sin nombre',
                         first(nombre_empresa ORDER BY id NULLS FIRST, nombre_empresa NULLS FIRST))
               FROM providers WHERE idProveedor = latest.asked
           ) AS company,
           (SELECT count(*) FROM own WHERE request_id = latest.request_id) AS total_servicios,
           (SELECT count(*) FROM own WHERE request_id = latest.request_id AND estado = 1) AS activos,
           (SELECT count(*) FROM own WHERE request_id = latest.request_id AND estado = 0)
               AS inactivos,
           (SELECT count(*) FROM booked WHERE request_id = latest.request_id) AS total_reservas
    FROM latest WHERE asked IS NOT NULL
),
labelled(request_id, report, label) AS (
    SELECT request_id, report, serviceName FROM booked WHERE report LIKE '%by_service'
    UNION ALL SELECT request_id, report, estado FROM booked WHERE report LIKE '%by_status'
    UNION ALL SELECT request_id, report, genero FROM guests WHERE report LIKE '%by_gender'
    UNION ALL SELECT request_id, report, pais FROM guests WHERE report LIKE '%by_nationality'
    UNION ALL SELECT request_id, report, estadoCivil FROM guests WHERE report LIKE '%marital_status'
),
answers(request_id, report, service_row, label, measure, amount) AS (
    SELECT request_id, report, id, serviceName, 'estado', estado::BIGINT
    FROM own WHERE report = 'provider_service_list'
    UNION ALL
    SELECT request_id, report, NULL, company,
           unnest(['total_servicios', 'activos', 'inactivos']),
           unnest([total_servicios, activos, inactivos])
    FROM totals WHERE report = 'provider_dashboard'
    UNION ALL
    SELECT request_id, report, NULL, NULL, 'total_servicios', total_servicios
    FROM totals WHERE report = 'provider_service_count'
    UNION ALL
    SELECT request_id, report, NULL, NULL, 'total_reservas', total_reservas
    FROM totals WHERE report = 'provider_booking_count'
    UNION ALL
    SELECT request_id, report, NULL, min(label),
           if(report LIKE '%by_service', 'total_reservas', 'total'), count(*)
    FROM labelled GROUP BY request_id, report, upper(strip_accents(label))
)
SELECT request_id, 200 AS status, NULL::VARCHAR AS error, * EXCLUDE (request_id) FROM answers
UNION ALL
SELECT request_id, 400, 'idProveedor es requerido', NULL, NULL, NULL, NULL, NULL
FROM latest WHERE asked IS NULL
