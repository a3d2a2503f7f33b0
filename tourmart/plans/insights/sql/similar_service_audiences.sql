WITH guests AS (
    SELECT *, count(tourist) OVER (PARTITION BY service) AS audience
    FROM (SELECT DISTINCT _idServicio AS service, _idTurista AS tourist FROM bookings)
)
SELECT a.service AS service_a,
       b.service AS service_b,
       count(*) AS shared_guests,
       count(*) / (a.audience + b.audience - count(*)) AS overlap
FROM guests AS a
JOIN guests AS b ON a.tourist = b.tourist AND a.service < b.service
WHERE a.audience >= 5 AND b.audience >= 5
GROUP BY a.service, b.service, a.audience, b.audience
HAVING count(*) * 10 >= (a.audience + b.audience - count(*)) * 3
