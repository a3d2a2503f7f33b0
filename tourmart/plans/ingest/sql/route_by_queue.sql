SELECT queue,
       CASE queue
           WHEN 'queue_proveedor' THEN 'providers'
           WHEN 'queue_services' THEN 'services'
           WHEN 'queue_turist' THEN 'tourists'
           WHEN 'queue_reservas' THEN 'bookings'
           WHEN 'my_queue_turistxpreferences_estadocivil' THEN 'searches'
           WHEN 'my_queue_turistxpreferences' THEN 'interests'
       END AS table_name,
       count(*) AS total,
       sum(octet_length(body))::BIGINT AS body_bytes,
       min(seq) AS first_seq,
       max(seq) AS last_seq
FROM messages
GROUP BY queue
