SELECT nombre_empresa, count(*) AS total FROM providers GROUP BY ALL
