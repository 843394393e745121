-- Lifetime order totals per merchant at every midnight from 2025-09-02 to 2025-12-01.
WITH days AS (
    SELECT CAST(g AS DATE) AS as_of_date, epoch_ms(g) AS cutoff
    FROM generate_series(TIMESTAMP '2025-09-02', TIMESTAMP '2025-12-01', INTERVAL 1 DAY) AS t(g)
)
SELECT d.as_of_date, p.merchant_id, count(*) AS order_count,
       CAST(sum(p.amount) AS DECIMAL(38,2)) AS order_value,
       count(*) FILTER (WHERE p.decision = 'REVIEW') AS review_count
FROM days d
JOIN purchase p ON p."timestamp" < d.cutoff
WHERE p.merchant_id IS NOT NULL
GROUP BY d.as_of_date, p.merchant_id
