-- Watch-list positions whose merchant has no snapshot row.
SELECT w.position, w.merchant_id
FROM {{watchlist_parse}} AS w
WHERE w.merchant_id NOT IN (SELECT merchant_id FROM {{fleet_snapshot}} AS f)
