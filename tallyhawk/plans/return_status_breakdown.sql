-- Requests per merchant and status, all time.
SELECT merchant_id, review_status, count(DISTINCT return_id) AS requests,
       min(initiated_at) AS oldest_initiated_at
FROM return_request
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id, review_status
