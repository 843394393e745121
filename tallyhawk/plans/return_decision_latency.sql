-- Opening-to-decision hours of requests decided in the last seven days.
WITH decided AS (
    SELECT DISTINCT * FROM return_request
    WHERE merchant_id IS NOT NULL AND review_status IN (1, 2)
      AND initiated_at IS NOT NULL AND updated_at IS NOT NULL
      AND updated_at >= initiated_at AND updated_at >= ${TS_MIN}
), hours AS (
    SELECT merchant_id, CAST(updated_at - initiated_at AS DOUBLE) / 3600000.0 AS hours FROM decided
), ranked AS (
    SELECT merchant_id, hours,
           row_number() OVER (PARTITION BY merchant_id ORDER BY hours) AS rn,
           count(*) OVER (PARTITION BY merchant_id) AS n
    FROM hours
)
SELECT merchant_id, max(n) AS decided,
       avg(hours) FILTER (WHERE rn = (n + 1) // 2 OR rn = n // 2 + 1) AS median_hours,
       max(hours) AS max_hours
FROM ranked
GROUP BY merchant_id
