SELECT table_name, id, idProveedor, nombre_empresa, usuarios_id, serviceid, serviceName, idTurista,
       genero, pais, estadoCivil, intereses, _idServicio, _idTurista, estado
FROM (
    SELECT 'providers' AS table_name, * FROM providers
    UNION ALL BY NAME
    SELECT 'services' AS table_name, * REPLACE (estado::VARCHAR AS estado) FROM services
    UNION ALL BY NAME
    SELECT 'tourists' AS table_name, * FROM tourists
    UNION ALL BY NAME
    SELECT 'searches' AS table_name, * FROM searches
    UNION ALL BY NAME
    SELECT 'interests' AS table_name, * FROM interests
    UNION ALL BY NAME
    SELECT 'bookings' AS table_name, * FROM bookings
)
