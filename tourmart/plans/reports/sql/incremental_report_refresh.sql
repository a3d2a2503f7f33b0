WITH net AS (
    SELECT id, arg_max(_idServicio, seq) AS _idServicio, arg_max(estado, seq) AS estado
    FROM booking_patches WHERE id IS NOT NULL GROUP BY id
),
both_versions AS (
    SELECT FALSE AS is_patched, _idServicio, estado FROM bookings
    UNION ALL
    SELECT TRUE, coalesce(net._idServicio, b._idServicio), coalesce(net.estado, b.estado)
    FROM bookings AS b FULL JOIN net ON net.id = b.id
)
SELECT idProveedor,
       both_versions.estado,
       count(*) FILTER (NOT is_patched) AS total_before,
       count(*) FILTER (is_patched) AS total_after
FROM both_versions
JOIN services ON serviceid = _idServicio
WHERE idProveedor <> 0
GROUP BY ALL
