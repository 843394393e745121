-- Orders, value, reviews and distinct customers per merchant and UTC day.
SELECT merchant_id, DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS day,
       count(*) AS order_count, CAST(sum(amount) AS DECIMAL(38,2)) AS order_value,
       count(*) FILTER (WHERE decision = 'REVIEW') AS review_count,
       count(DISTINCT customer_id) AS unique_customers
FROM purchase
WHERE merchant_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
