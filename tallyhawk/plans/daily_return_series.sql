-- Requests per merchant and UTC opening day, by status.
SELECT merchant_id, DATE '1970-01-01' + CAST(floor(initiated_at / 86400000) AS INTEGER) AS day,
       count(DISTINCT return_id) AS requests,
       count(DISTINCT return_id) FILTER (WHERE review_status = 1) AS approved,
       count(DISTINCT return_id) FILTER (WHERE review_status = 2) AS declined,
       count(DISTINCT return_id) FILTER (WHERE review_status = 0) AS pending
FROM return_request
WHERE merchant_id IS NOT NULL AND initiated_at IS NOT NULL
GROUP BY 1, 2
