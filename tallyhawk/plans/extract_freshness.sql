-- Rows, requests, first deliveries and the largest lag of each status extract.
WITH first_seen AS (
    SELECT return_id, min(extracted_at) AS extracted_at FROM return_updates GROUP BY return_id
), new_requests AS (
    SELECT extracted_at, count(*) AS new_requests
    FROM first_seen f
    WHERE NOT EXISTS (SELECT 1 FROM return_request r WHERE r.return_id = f.return_id)
    GROUP BY extracted_at
)
SELECT u.extracted_at, count(*) AS rows, count(DISTINCT u.return_id) AS requests,
       coalesce(max(n.new_requests), 0) AS new_requests,
       max(CAST(epoch_ms(u.extracted_at) - u.updated_at AS DOUBLE) / 3600000.0) AS max_lag_hours
FROM return_updates u
LEFT JOIN new_requests n ON n.extracted_at = u.extracted_at
GROUP BY u.extracted_at
