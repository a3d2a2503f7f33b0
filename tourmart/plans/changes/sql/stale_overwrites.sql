WITH cells AS (
    UNPIVOT (
        SELECT DISTINCT serviceid, seq, sent_at, serviceName,
                        idProveedor::VARCHAR AS idProveedor, estado::VARCHAR AS estado
        FROM service_patches
    ) ON idProveedor, serviceName, estado INTO NAME column_name VALUE value
),
kept AS (SELECT DISTINCT ON (serviceid, column_name) * FROM cells ORDER BY seq DESC),
newest AS (
    SELECT DISTINCT ON (serviceid, column_name) * FROM cells
    WHERE sent_at IS NOT NULL ORDER BY sent_at DESC, seq DESC
)
SELECT serviceid, column_name,
       kept.seq AS kept_seq, kept.value AS kept_value,
       newest.seq AS newest_seq, newest.value AS newest_value
FROM kept
JOIN newest USING (serviceid, column_name)
WHERE kept.sent_at IS NOT NULL AND kept.value <> newest.value
