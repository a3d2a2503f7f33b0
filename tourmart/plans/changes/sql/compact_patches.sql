SELECT id,
       arg_max(_idServicio, seq) AS _idServicio,
       arg_max(_idTurista, seq) AS _idTurista,
       arg_max(estado, seq) AS estado,
       count(DISTINCT seq) AS patches,
       min(seq) AS first_seq,
       max(seq) AS last_seq
FROM booking_patches
WHERE id IS NOT NULL
GROUP BY id
