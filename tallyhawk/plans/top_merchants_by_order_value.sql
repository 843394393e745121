-- The 100 merchants with the highest seven-day order value.
SELECT CAST(row_number() OVER (ORDER BY order_value_7d DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, order_value_7d, order_count_7d
FROM {{order_metrics}} AS o
WHERE order_value_7d IS NOT NULL
ORDER BY order_value_7d DESC, merchant_id
LIMIT 100
