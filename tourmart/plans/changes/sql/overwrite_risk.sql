WITH patches AS (
    SELECT DISTINCT *,
           if(_idServicio IS NULL, '_idTurista', '_idServicio') AS key_name,
           coalesce(_idServicio, _idTurista) AS key_value
    FROM booking_patches
    WHERE id IS NULL AND coalesce(_idServicio, _idTurista) IS NOT NULL
),
keyed_rows AS (
    SELECT '_idServicio' AS key_name, _idServicio AS key_value, * FROM bookings
    UNION ALL
    SELECT '_idTurista', _idTurista, * FROM bookings
)
SELECT seq, p.key_name, p.key_value,
       count(b.key_name) AS rows_matched,
       count(b.key_name) FILTER (
           coalesce(p._idTurista, b._idTurista) IS DISTINCT FROM b._idTurista
           OR coalesce(p.estado, b.estado) IS DISTINCT FROM b.estado
       ) AS rows_changed
FROM patches AS p
LEFT JOIN keyed_rows AS b ON b.key_name = p.key_name AND b.key_value = p.key_value
GROUP BY ALL
