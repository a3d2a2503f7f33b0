WITH used AS (
    SELECT id, seq, make_timestamp(epoch_us(sent_at)) AS sent_at, lower(trim(estado, ' ')) AS state
    FROM booking_patches
    WHERE id IS NOT NULL AND sent_at IS NOT NULL
),
requests AS (
    SELECT id, min(sent_at) AS asked_at, min(sent_at) + INTERVAL 48 HOURS AS expiry
    FROM used WHERE state = 'pendiente' GROUP BY id
)
SELECT DISTINCT ON (requests.id)
       requests.id,
       asked_at,
       coalesce(state, if((SELECT max(sent_at) FROM used) > expiry, 'overdue', 'waiting'))
           AS outcome,
       sent_at AS decided_at
FROM requests
LEFT JOIN used ON used.id = requests.id
    AND state IN ('confirmada', 'cancelada')
    AND sent_at BETWEEN asked_at AND expiry
ORDER BY requests.id, sent_at, seq
