SELECT serviceid,
       min(idProveedor) AS idProveedor,
       min(serviceName) AS serviceName,
       (SELECT count(*) FROM bookings WHERE _idServicio = serviceid) AS cancelled
FROM services
WHERE estado = 1 AND serviceid IS NOT NULL AND NOT EXISTS (
    FROM bookings AS b
    WHERE _idServicio = serviceid AND lower(trim(b.estado, ' ')) IS DISTINCT FROM 'cancelada'
)
GROUP BY serviceid
