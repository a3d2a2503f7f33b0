WITH RECURSIVE logins AS (
    SELECT DISTINCT idProveedor, usuarios_id FROM providers WHERE idProveedor IS NOT NULL
),
reachable (idProveedor, other) AS (
    SELECT idProveedor, idProveedor FROM logins
    UNION
    SELECT reachable.idProveedor, sharing.idProveedor
    FROM reachable
    JOIN logins ON logins.idProveedor = other
    JOIN logins AS sharing ON sharing.usuarios_id = logins.usuarios_id
)
SELECT idProveedor, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY idProveedor
