-- The watch-list snapshot as written to the dated CSV file (position dropped).
SELECT * EXCLUDE (position) FROM {{merchant_snapshot}} AS s
