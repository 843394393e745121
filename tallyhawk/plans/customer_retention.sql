-- Customers of each weekly cohort of a merchant that ordered again, by weeks since the first order.
WITH visits AS (
    SELECT DISTINCT merchant_id, customer_id,
           CAST(date_trunc('week', make_timestamp("timestamp" * 1000)) AS DATE) AS week
    FROM purchase
    WHERE merchant_id IS NOT NULL AND customer_id IS NOT NULL AND "timestamp" IS NOT NULL
), cohorts AS (
    SELECT *, min(week) OVER (PARTITION BY merchant_id, customer_id) AS cohort_week FROM visits
), sizes AS (
    SELECT merchant_id, cohort_week, count(DISTINCT customer_id) AS cohort_size FROM cohorts GROUP BY 1, 2
)
SELECT merchant_id, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later,
       count(DISTINCT customer_id) AS customers, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention
FROM cohorts JOIN sizes USING (merchant_id, cohort_week)
GROUP BY 1, 2, 3
