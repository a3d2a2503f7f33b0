SELECT pais, intereses, count(*) AS total FROM interests GROUP BY ALL
