-- The formatted report rows of each watch-list position with a snapshot row.
SELECT w.position, r.*
FROM {{watchlist_parse}} AS w
JOIN {{report_rows}} AS r ON r.merchant_id = w.merchant_id
