SELECT 'admin_dashboard' AS report, 'Todos' AS label_1, NULL AS label_2, NULL AS label_3,
       'total_servicios' AS measure, count(*) AS amount
FROM services
UNION ALL
SELECT 'admin_dashboard', 'Todos', NULL, NULL, 'activos', count(*) FROM services WHERE estado = 1
UNION ALL
SELECT 'admin_dashboard', 'Todos', NULL, NULL, 'inactivos', count(*) FROM services WHERE estado = 0
UNION ALL
SELECT 'preferences_by_profile', genero, estadoCivil, intereses, 'total', count(*)
FROM searches GROUP BY ALL
UNION ALL
SELECT 'interests_by_country', pais, intereses, NULL, 'total', count(*) FROM interests GROUP BY ALL
UNION ALL
SELECT 'providers_by_company', nombre_empresa, NULL, NULL, 'total', count(*)
FROM providers GROUP BY ALL
UNION ALL
SELECT 'tourist_count', NULL, NULL, NULL, 'total', count(*) FROM tourists
UNION ALL
SELECT 'tourists_by_gender', genero, NULL, NULL, 'total', count(*) FROM tourists GROUP BY ALL
UNION ALL
SELECT 'tourists_by_nationality', pais, NULL, NULL, 'value', count(*) FROM tourists GROUP BY ALL
UNION ALL (
    SELECT 'top_requested_services', intereses, NULL, NULL, 'total', count(*) AS total
    FROM searches GROUP BY ALL
    ORDER BY total DESC, intereses NULLS LAST LIMIT 10
)
UNION ALL (
    SELECT 'top_active_providers', nombre_empresa, NULL, NULL, 'total', count(*) AS total
    FROM services JOIN providers ON providers.id = services.idProveedor
    WHERE estado = 1 GROUP BY ALL
    ORDER BY total DESC, nombre_empresa NULLS LAST LIMIT 5
)
UNION ALL
SELECT 'bookings_with_service', NULL, NULL, NULL, 'rows', count(*)
FROM bookings LEFT JOIN services ON serviceid = _idServicio
