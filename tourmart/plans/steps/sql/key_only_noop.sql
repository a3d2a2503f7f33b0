SELECT DISTINCT seq,
       serviceid,
       greatest(
           (SELECT count(*) FROM services WHERE serviceid = p.serviceid),
           EXISTS (FROM service_patches WHERE serviceid = p.serviceid AND seq < p.seq)::BIGINT
       ) AS rows_matched
FROM service_patches AS p
WHERE idProveedor IS NULL AND serviceName IS NULL AND estado IS NULL AND rows_matched > 0
