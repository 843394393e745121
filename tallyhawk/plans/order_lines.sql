-- Cart items paired with a purchase of the same order and the same merchant.
SELECT c.id, c.purchase_order, c.merchant_id, p."timestamp"
FROM cart_item c
JOIN purchase p ON p.order_id = c.purchase_order AND p.merchant_id = c.merchant_id
