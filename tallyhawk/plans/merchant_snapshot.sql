-- The fleet snapshot rows of the watched merchants, one per watch-list position.
SELECT w.position, f.*
FROM {{watchlist_parse}} AS w
JOIN {{fleet_snapshot}} AS f ON f.merchant_id = w.merchant_id
