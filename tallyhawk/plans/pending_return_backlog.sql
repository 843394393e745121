-- Pending requests per merchant in the current state.
SELECT merchant_id, count(*) AS pending,
       count(*) FILTER (WHERE initiated_at < ${TS_MIN}) AS pending_over_7d,
       min(initiated_at) AS oldest_initiated_at
FROM {{return_request_latest}} AS l
WHERE merchant_id IS NOT NULL AND review_status = 0
GROUP BY merchant_id
