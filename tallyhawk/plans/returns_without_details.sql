-- Return requests that have no detail line.
SELECT DISTINCT return_id, merchant_id, initiated_at, review_status
FROM return_request r
WHERE NOT EXISTS (SELECT 1 FROM return_details d WHERE d.return_id = r.return_id)
