-- Hours since each merchant's last order, and its longest pause in the four weeks before that order.
WITH dated AS (
    SELECT merchant_id, order_id, "timestamp" AS t, max("timestamp") OVER (PARTITION BY merchant_id) AS latest
    FROM purchase WHERE merchant_id IS NOT NULL AND "timestamp" <= ${AS_OF}
), pauses AS (
    SELECT merchant_id, max(p) / 3600000 AS longest FROM (
        SELECT merchant_id, t - lag(t) OVER (PARTITION BY merchant_id ORDER BY t) AS p
        FROM (SELECT DISTINCT merchant_id, t FROM dated WHERE t >= latest - 2419200000)) GROUP BY 1
), counts AS (
    SELECT merchant_id, max(latest) AS last_order_at, count(DISTINCT order_id) AS orders
    FROM dated WHERE t >= latest - 2419200000 GROUP BY 1
)
SELECT merchant_id, last_order_at, (${AS_OF} - last_order_at) / 3600000 AS silence_hours, orders,
       longest AS longest_pause_hours,
       coalesce((${AS_OF} - last_order_at) / 3600000 > longest, false) AS is_silent
FROM counts JOIN pauses USING (merchant_id)
