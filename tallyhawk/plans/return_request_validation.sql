-- Failing checks of return requests, one row per request and reason.
SELECT DISTINCT return_id, reason FROM (
    SELECT return_id, 'null_merchant' AS reason FROM return_request WHERE merchant_id IS NULL
    UNION ALL SELECT return_id, 'null_initiated' FROM return_request WHERE initiated_at IS NULL
    UNION ALL SELECT return_id, 'bad_status' FROM return_request
        WHERE review_status IS NULL OR review_status NOT IN (0, 1, 2, 3)
    UNION ALL SELECT return_id, 'time_order' FROM return_request WHERE updated_at < initiated_at
) AS failures
