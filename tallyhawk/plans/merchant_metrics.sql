-- The snapshot metrics of the first watched merchant, without its name.
SELECT * EXCLUDE (merchant_name)
FROM {{fleet_snapshot}} AS f
WHERE merchant_id = (SELECT merchant_id FROM {{watchlist_parse}} AS w WHERE position = 1)
