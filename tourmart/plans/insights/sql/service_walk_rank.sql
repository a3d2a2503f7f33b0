WITH RECURSIVE links AS MATERIALIZED (
    SELECT *,
           count(*) OVER (PARTITION BY serviceid) AS guests,
           count(*) OVER (PARTITION BY tourist) AS booked,
           count(DISTINCT serviceid) OVER () AS n
    FROM (SELECT DISTINCT _idServicio AS serviceid, _idTurista AS tourist FROM bookings)
    WHERE serviceid IS NOT NULL AND tourist IS NOT NULL
),
walk (step, serviceid, guests, score) AS (
    SELECT DISTINCT 0, serviceid, guests, 1 / n FROM links
    UNION ALL
    SELECT step + 1, serviceid, guests, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(received / booked)
    FROM (
        SELECT step, tourist, sum(score / guests) AS received
        FROM walk JOIN links USING (serviceid, guests)
        WHERE step < 10
        GROUP BY step, tourist
    )
    JOIN links USING (tourist)
    GROUP BY step, serviceid, guests, n
)
SELECT serviceid, guests, score FROM walk WHERE step = 10
