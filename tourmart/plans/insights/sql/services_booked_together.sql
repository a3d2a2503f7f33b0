WITH guests AS (SELECT DISTINCT _idServicio AS service, _idTurista AS tourist FROM bookings)
SELECT a.service AS serviceid,
       row_number() OVER (PARTITION BY a.service ORDER BY count(*) DESC, b.service)::INTEGER
           AS place,
       b.service AS other_serviceid,
       count(*) AS shared_guests
FROM guests AS a
JOIN guests AS b ON a.tourist = b.tourist AND a.service <> b.service
GROUP BY a.service, b.service
HAVING count(*) >= 3
QUALIFY place <= 5
