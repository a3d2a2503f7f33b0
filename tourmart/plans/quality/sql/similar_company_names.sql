-- DuckDB's levenshtein counts bytes, so the edits are spelled out on characters.
WITH names AS (
    SELECT lower(trim(nombre_empresa, ' ')) AS name, count(*) AS copies
    FROM providers
    WHERE trim(nombre_empresa, ' ') <> ''
    GROUP BY ALL
),
shortened AS (
    SELECT name, spot, left(name, spot - 1) || substr(name, spot + 1) AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS spot FROM names)
),
edits AS (
    SELECT a.name AS name_a, b.name AS name_b
    FROM shortened AS a JOIN shortened AS b USING (spot, rest)
    WHERE a.name < b.name
    UNION
    SELECT least(name, rest), greatest(name, rest) FROM shortened
)
SELECT name_a, name_b, a.copies AS rows_a, b.copies AS rows_b
FROM edits
JOIN names AS a ON a.name = name_a
JOIN names AS b ON b.name = name_b
