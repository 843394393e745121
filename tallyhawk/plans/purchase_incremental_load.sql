-- The stored order table holds each order id once, with all its columns.
SELECT * FROM {{purchase_dedup}} AS d
