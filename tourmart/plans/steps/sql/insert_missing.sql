SELECT serviceid,
       arg_max(idProveedor, seq) AS idProveedor,
       arg_max(serviceName, seq) AS serviceName,
       arg_max(estado, seq) AS estado,
       min(seq) AS first_seq
FROM service_patches
ANTI JOIN services USING (serviceid)
WHERE serviceid IS NOT NULL
GROUP BY serviceid
