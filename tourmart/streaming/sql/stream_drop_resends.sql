SELECT min(seq) AS seq,
       make_timestamp(epoch_us(received_at))::DATE AS received_on,
       count(*) - 1 AS resends
FROM messages
WHERE queue = 'queue_turist'
GROUP BY received_on, body
