SELECT DISTINCT seq, idProveedor, serviceName, estado FROM service_patches WHERE serviceid IS NULL
