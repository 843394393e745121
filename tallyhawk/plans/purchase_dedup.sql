-- One row per order: replayed copies are identical.
SELECT DISTINCT * FROM purchase
