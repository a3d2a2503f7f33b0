WITH pairs AS (
    SELECT idProveedor, (SELECT count(*) FROM tourists WHERE idTurista = _idTurista) AS profiles
    FROM services
    JOIN bookings ON _idServicio = serviceid
    WHERE idProveedor <> 0
)
SELECT idProveedor,
       count(*) AS total_reservas,
       count(*) FILTER (profiles = 0) AS dropped,
       sum(greatest(profiles - 1, 0))::BIGINT AS extra,
       sum(profiles)::BIGINT AS guest_rows
FROM pairs
GROUP BY ALL
