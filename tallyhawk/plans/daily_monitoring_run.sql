-- The run returns the watch-list snapshot it wrote.
SELECT * FROM {{merchant_snapshot}} AS s
