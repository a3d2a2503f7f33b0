SELECT intereses, count(*) AS estimate
FROM searches
WHERE intereses IS NOT NULL
GROUP BY intereses
HAVING count(*) * 200 >= (SELECT count(intereses) FROM searches)
