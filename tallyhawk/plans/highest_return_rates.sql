-- The 50 merchants with the highest seven-day return rate.
SELECT CAST(row_number() OVER (ORDER BY return_rate_7d DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, return_rate_7d, return_value_7d, order_value_7d
FROM {{fleet_snapshot}} AS f
WHERE return_rate_7d IS NOT NULL
ORDER BY return_rate_7d DESC, merchant_id
LIMIT 50
