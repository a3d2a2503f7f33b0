WITH booked AS (
    SELECT *,
           count(*) OVER (PARTITION BY idProveedor, _idServicio) AS of_service,
           count(*) OVER (PARTITION BY idProveedor, _idTurista) AS of_tourist
    FROM bookings
    JOIN (SELECT DISTINCT serviceid, idProveedor FROM services) ON serviceid = _idServicio
    WHERE idProveedor <> 0
)
SELECT idProveedor,
       count(*) AS reservas,
       count(*) FILTER (lower(trim(estado, ' ')) = 'cancelada') / count(*) AS cancel_rate,
       count(DISTINCT _idTurista) AS guests,
       count(DISTINCT _idTurista) FILTER (of_tourist > 1) AS returning_guests,
       max(of_service) / count(*) AS top_service_share,
       rank() OVER (ORDER BY count(*) DESC) AS volume_rank
FROM booked
GROUP BY idProveedor
