SELECT s.id,
       s.serviceid,
       coalesce(arg_max(p.idProveedor, seq), s.idProveedor) AS idProveedor,
       coalesce(arg_max(p.serviceName, seq), s.serviceName) AS serviceName,
       coalesce(arg_max(p.estado, seq), s.estado) AS estado
FROM (SELECT *, row_number() OVER () AS stored_row FROM services) AS s
LEFT JOIN service_patches AS p ON p.serviceid = s.serviceid
GROUP BY stored_row, s.id, s.serviceid, s.idProveedor, s.serviceName, s.estado
