-- Cart items pointing to an order that is not in purchase.
SELECT DISTINCT id, purchase_order, merchant_id
FROM cart_item c
WHERE NOT EXISTS (SELECT 1 FROM purchase p WHERE p.order_id = c.purchase_order)
