-- Merchant ids listed more than once.
SELECT id, count(*) AS rows, count(DISTINCT name) AS distinct_names,
       bool_or(name IS NULL) AS has_null_name
FROM merchant
GROUP BY id
HAVING count(*) >= 2
