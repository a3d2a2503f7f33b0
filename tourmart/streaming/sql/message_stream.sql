SELECT seq, queue, octet_length(body) AS body_bytes FROM messages
