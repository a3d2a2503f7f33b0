SELECT grouping(estado, genero, pais, estadoCivil)::INTEGER AS rolled_up,
       estado, genero, pais, estadoCivil,
       count(*) AS total
FROM bookings
JOIN tourists ON idTurista = _idTurista
GROUP BY CUBE (estado, genero, pais, estadoCivil)
HAVING count(*) > 0
