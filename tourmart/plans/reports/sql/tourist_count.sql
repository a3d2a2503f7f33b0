SELECT count(*) AS total FROM tourists
