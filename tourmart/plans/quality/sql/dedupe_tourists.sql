WITH votes AS (
    SELECT *,
           count(genero) OVER (PARTITION BY idTurista, genero) AS for_gender,
           count(pais) OVER (PARTITION BY idTurista, pais) AS for_country,
           count(estadoCivil) OVER (PARTITION BY idTurista, estadoCivil) AS for_status
    FROM tourists
    WHERE idTurista IS NOT NULL
)
SELECT idTurista,
       first(genero ORDER BY for_gender DESC, genero) AS genero,
       first(pais ORDER BY for_country DESC, pais) AS pais,
       first(estadoCivil ORDER BY for_status DESC, estadoCivil) AS estadoCivil,
       count(*) AS source_rows,
       greatest(count(DISTINCT genero), count(DISTINCT pais), count(DISTINCT estadoCivil)) > 1
           AS conflicting
FROM votes
GROUP BY idTurista
