WITH names AS (SELECT * FROM providers WHERE nombre_empresa IS NOT NULL),
owners AS (
    SELECT idProveedor AS owner_id, count(*) FILTER (estado = 1) AS activos
    FROM services WHERE idProveedor <> 0 GROUP BY ALL
),
compared AS (
    SELECT *,
           list_sort(ARRAY(SELECT DISTINCT nombre_empresa FROM names WHERE idProveedor = owner_id))
               AS dashboard,
           list_sort(ARRAY(SELECT DISTINCT nombre_empresa FROM names WHERE id = owner_id))
               AS ranking
    FROM owners
)
SELECT owner_id AS idProveedor,
       dashboard[1] AS dashboard_name, ranking[1] AS ranking_name,
       len(dashboard) AS dashboard_names, len(ranking) AS ranking_names,
       activos
FROM compared
WHERE dashboard <> ranking
