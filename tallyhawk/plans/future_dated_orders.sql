-- Orders dated after the evaluation time, per merchant (NULL merchant included).
SELECT merchant_id, count(DISTINCT order_id) AS orders, max("timestamp") AS latest_timestamp
FROM purchase
WHERE "timestamp" > ${AS_OF}
GROUP BY merchant_id
