WITH net AS (
    SELECT serviceid,
           arg_max(idProveedor, seq) AS idProveedor,
           arg_max(serviceName, seq) AS serviceName,
           arg_max(estado, seq) AS estado
    FROM service_patches
    GROUP BY serviceid, if(serviceid IS NULL, seq, NULL)
),
merged AS (
    SELECT s.id,
           coalesce(net.serviceid, s.serviceid) AS serviceid,
           coalesce(net.idProveedor, s.idProveedor) AS idProveedor,
           coalesce(net.serviceName, s.serviceName) AS serviceName,
           coalesce(net.estado, s.estado) AS estado
    FROM services AS s
    FULL JOIN net ON net.serviceid = s.serviceid
)
SELECT * FROM merged
