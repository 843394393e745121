-- Detail lines of requests found neither in return_request nor in return_updates.
SELECT return_id, count(*) AS lines, CAST(sum(amount * quantity) AS DECIMAL(38,2)) AS value
FROM return_details d
WHERE NOT EXISTS (SELECT 1 FROM return_request r WHERE r.return_id = d.return_id)
  AND NOT EXISTS (SELECT 1 FROM return_updates u WHERE u.return_id = d.return_id)
GROUP BY return_id
