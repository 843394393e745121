-- Orders and order value per merchant and whole UTC hour.
SELECT merchant_id, epoch_ms(CAST(floor("timestamp" / 3600000) AS BIGINT) * 3600000) AS hour_start,
       count(*) AS order_count, CAST(sum(amount) AS DECIMAL(38,2)) AS order_value
FROM purchase
WHERE merchant_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
