WITH steps AS (
    SELECT id,
           lag(lower(trim(estado, ' '))) OVER (PARTITION BY id ORDER BY seq) AS from_state,
           lower(trim(estado, ' ')) AS to_state
    FROM (SELECT DISTINCT * FROM booking_patches WHERE id IS NOT NULL AND estado IS NOT NULL)
)
SELECT from_state, to_state, count(*) AS moves, count(DISTINCT id) AS booking_count
FROM steps
WHERE from_state IS DISTINCT FROM to_state
GROUP BY ALL
