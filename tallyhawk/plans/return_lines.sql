-- Return requests paired with each of their detail lines.
SELECT r.return_id, r.merchant_id, r.initiated_at, r.updated_at, r.review_status,
       d.amount, d.quantity, CAST(d.amount * d.quantity AS DECIMAL(38,2)) AS line_value
FROM return_request r
JOIN return_details d ON d.return_id = r.return_id
