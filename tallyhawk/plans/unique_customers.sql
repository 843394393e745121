-- Distinct non-null customers per merchant in the four windows.
SELECT merchant_id,
       count(DISTINCT customer_id) FILTER (WHERE "timestamp" >= ${TS_MIN}) AS unique_customers_7d,
       count(DISTINCT customer_id) FILTER (WHERE "timestamp" BETWEEN ${TS_WOW} AND ${TS_MIN}) AS unique_customers_wow,
       count(DISTINCT customer_id) FILTER (WHERE "timestamp" >= ${TS_NOW}) AS unique_customers_now,
       count(DISTINCT customer_id) AS unique_customers_global
FROM purchase
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
