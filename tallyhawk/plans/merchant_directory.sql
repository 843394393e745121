-- One display name per merchant id: the smallest non-null name in byte order.
SELECT id AS merchant_id, min(name) AS merchant_name, count(*) AS source_rows
FROM merchant
WHERE id IS NOT NULL
GROUP BY id
