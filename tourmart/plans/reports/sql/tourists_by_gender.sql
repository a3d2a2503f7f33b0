SELECT genero, count(*) AS total FROM tourists GROUP BY ALL
