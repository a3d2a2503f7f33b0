SELECT intereses, count(*) AS total
FROM searches
GROUP BY ALL
ORDER BY total DESC, intereses NULLS LAST
LIMIT 10
