-- The 50 largest week-over-week moves of last-24-hour order value.
WITH moved AS (
    SELECT merchant_id, order_value_now, order_value_wow,
           CAST(order_value_wow - order_value_now AS DECIMAL(38,2)) AS wow_delta
    FROM {{order_metrics}} AS o
    WHERE order_value_now IS NOT NULL AND order_value_wow IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY abs(wow_delta) DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, order_value_now, order_value_wow, wow_delta
FROM moved
ORDER BY abs(wow_delta) DESC, merchant_id
LIMIT 50
