WITH offers AS (
    SELECT DISTINCT ON (serviceid) * FROM services
    ORDER BY serviceid, id NULLS LAST, idProveedor NULLS LAST, serviceName NULLS LAST
),
named AS (
    SELECT DISTINCT ON (idProveedor) idProveedor AS registered, nombre_empresa AS company
    FROM providers
    ORDER BY idProveedor, id NULLS FIRST, nombre_empresa NULLS FIRST
),
votes AS (
    SELECT *,
           count(genero) OVER (PARTITION BY idTurista, genero) AS for_gender,
           count(pais) OVER (PARTITION BY idTurista, pais) AS for_country,
           count(estadoCivil) OVER (PARTITION BY idTurista, estadoCivil) AS for_status
    FROM tourists
),
guests AS (
    SELECT idTurista,
           first(genero ORDER BY for_gender DESC, genero) AS genero,
           first(pais ORDER BY for_country DESC, pais) AS pais,
           first(estadoCivil ORDER BY for_status DESC, estadoCivil) AS estadoCivil
    FROM votes GROUP BY idTurista
)
SELECT bookings.*,
       idProveedor,
       serviceName,
       if(idProveedor <> 0, if(registered IS NULL, 'Sin nombre', company), NULL) AS nombre_empresa,
       genero,
       pais,
       estadoCivil,
       serviceid IS NOT NULL AS service_known,
       idTurista IS NOT NULL AS tourist_known
FROM bookings
LEFT JOIN offers ON serviceid = _idServicio
LEFT JOIN named ON registered = idProveedor
LEFT JOIN guests ON idTurista = _idTurista
