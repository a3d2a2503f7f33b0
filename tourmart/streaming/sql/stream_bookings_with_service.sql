SELECT DISTINCT seq, p.id, _idServicio, _idTurista, p.estado, idProveedor, serviceName
FROM booking_patches AS p
LEFT JOIN services ON serviceid = _idServicio
WHERE _idServicio IS NOT NULL
