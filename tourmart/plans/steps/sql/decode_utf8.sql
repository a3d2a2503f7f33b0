SELECT seq, try(decode(body)) AS text FROM messages
