WITH lists AS (
    SELECT TRUE AS is_search, NULL AS pais, intereses FROM searches
    UNION ALL
    SELECT FALSE, pais, intereses FROM interests
),
items AS (
    SELECT *, unnest(list_distinct([lower(trim(x, ' ')) FOR x IN split(intereses, ',')])) AS item
    FROM lists
)
SELECT item,
       count(*) FILTER (is_search) AS searched,
       count(*) FILTER (NOT is_search) AS declared,
       count(DISTINCT pais) AS countries
FROM items
WHERE item <> ''
GROUP BY item
