SELECT min(pais) AS name, count(*) AS value, count(DISTINCT pais) AS spellings
FROM tourists
GROUP BY upper(strip_accents(pais))
