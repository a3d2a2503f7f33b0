SELECT pais,
       row_number() OVER (PARTITION BY pais ORDER BY count(*) DESC, serviceid)::INTEGER AS place,
       serviceid,
       serviceName,
       count(*) AS total
FROM bookings
JOIN (SELECT DISTINCT idTurista, pais FROM tourists WHERE pais IS NOT NULL)
    ON idTurista = _idTurista
JOIN (SELECT serviceid, min(serviceName) AS serviceName FROM services GROUP BY serviceid)
    ON serviceid = _idServicio
GROUP BY pais, serviceid, serviceName
QUALIFY place <= 5
