-- One row per order-line id: replayed copies are identical.
SELECT DISTINCT * FROM cart_item
