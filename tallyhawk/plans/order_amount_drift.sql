-- Greatest difference between the amount distributions of recent and earlier orders.
WITH orders AS (
    SELECT DISTINCT order_id, merchant_id, amount, "timestamp" >= ${TS_MIN} AS recent
    FROM purchase
    WHERE merchant_id IS NOT NULL AND amount IS NOT NULL AND "timestamp" >= ${AS_OF} - 3024000000
), sizes AS (
    SELECT merchant_id, count(*) FILTER (recent) AS n, count(*) FILTER (NOT recent) AS m
    FROM orders GROUP BY merchant_id HAVING n > 0 AND m > 0
), shares AS (
    SELECT merchant_id, n, m,
           abs(count(*) FILTER (recent) OVER w / n - count(*) FILTER (NOT recent) OVER w / m) AS difference
    FROM orders JOIN sizes USING (merchant_id)
    WINDOW w AS (PARTITION BY merchant_id ORDER BY amount RANGE UNBOUNDED PRECEDING)
)
SELECT merchant_id, n AS recent_orders, m AS earlier_orders, max(difference) AS distance,
       max(difference) > 1.63 * sqrt((n + m) / (n * m)) AS drifted
FROM shares GROUP BY merchant_id, n, m
