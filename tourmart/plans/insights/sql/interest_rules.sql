WITH items AS MATERIALIZED (
    SELECT DISTINCT basket, lower(trim(part, ' ')) AS item
    FROM (
        SELECT row_number() OVER () AS basket, unnest(split(intereses, ',')) AS part FROM searches
    )
    WHERE trim(part, ' ') <> ''
),
antecedents AS (
    SELECT basket, [item] AS members FROM items
    UNION ALL
    SELECT basket, [a.item, b.item] FROM items AS a JOIN items AS b USING (basket)
    WHERE a.item < b.item
),
support AS (SELECT members, count(*) AS baskets FROM antecedents GROUP BY members),
rules AS (
    SELECT members, item, count(*) AS together, (SELECT count(DISTINCT basket) FROM items) AS n
    FROM antecedents JOIN items USING (basket)
    WHERE NOT list_contains(members, item)
    GROUP BY members, item
)
SELECT array_to_string(rules.members, ',') AS antecedent,
       item AS consequent,
       together,
       together / given.baskets AS confidence,
       together / given.baskets * n / alone.baskets AS lift
FROM rules
JOIN support AS given ON given.members = rules.members
JOIN support AS alone ON alone.members = [item]
WHERE together >= 2 AND together * 500 >= n AND together * 5 >= given.baskets
