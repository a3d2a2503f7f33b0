SELECT pais AS name, count(*) AS value FROM tourists GROUP BY ALL
