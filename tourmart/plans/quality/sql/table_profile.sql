WITH declared AS (
    SELECT table_name, column_name, column_type = 'VARCHAR' AS is_text
    FROM (
        SELECT 'providers' AS table_name, * FROM (DESCRIBE providers)
        UNION ALL SELECT 'services', * FROM (DESCRIBE services)
        UNION ALL SELECT 'tourists', * FROM (DESCRIBE tourists)
        UNION ALL SELECT 'searches', * FROM (DESCRIBE searches)
        UNION ALL SELECT 'interests', * FROM (DESCRIBE interests)
        UNION ALL SELECT 'bookings', * FROM (DESCRIBE bookings)
    )
),
objects AS (
    SELECT 'providers' AS table_name, to_json(t) AS fields FROM providers AS t
    UNION ALL SELECT 'services', to_json(t) FROM services AS t
    UNION ALL SELECT 'tourists', to_json(t) FROM tourists AS t
    UNION ALL SELECT 'searches', to_json(t) FROM searches AS t
    UNION ALL SELECT 'interests', to_json(t) FROM interests AS t
    UNION ALL SELECT 'bookings', to_json(t) FROM bookings AS t
),
cells AS (
    SELECT table_name, column_name, fields ->> column_name AS value, TRUE AS is_row
    FROM (SELECT *, unnest(json_keys(fields)) AS column_name FROM objects)
),
counts AS (
    SELECT table_name, column_name, value, count(is_row) AS copies
    FROM declared
    LEFT JOIN cells USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name,
       column_name,
       sum(copies)::BIGINT AS total_rows,
       sum(if(value IS NULL, copies, 0))::BIGINT AS null_rows,
       count(value) AS distinct_values,
       count(value) FILTER (copies > 1) AS repeated_values,
       first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(if(value IS NULL, 0, copies)) AS top_rows
FROM counts
GROUP BY ALL
