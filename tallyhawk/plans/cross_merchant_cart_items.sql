-- Cart items whose merchant differs from their order's merchant.
SELECT DISTINCT c.id, c.purchase_order, c.merchant_id AS item_merchant_id, p.merchant_id AS order_merchant_id
FROM cart_item c
JOIN purchase p ON p.order_id = c.purchase_order
WHERE c.merchant_id IS NOT NULL AND p.merchant_id IS NOT NULL AND c.merchant_id <> p.merchant_id
