-- Active merchants without a fleet snapshot row, and why.
WITH candidates AS (
    SELECT merchant_id FROM purchase WHERE merchant_id IS NOT NULL
    UNION
    SELECT merchant_id FROM cart_item WHERE merchant_id IS NOT NULL
    UNION
    SELECT merchant_id FROM return_request WHERE merchant_id IS NOT NULL
), with_orders AS (
    SELECT DISTINCT merchant_id FROM purchase WHERE merchant_id IS NOT NULL
), with_lines AS (
    SELECT DISTINCT merchant_id FROM {{order_lines}} AS l
)
SELECT c.merchant_id,
       CASE WHEN o.merchant_id IS NULL THEN 'no_orders' ELSE 'no_own_lines' END AS reason
FROM candidates c
LEFT JOIN with_orders o ON o.merchant_id = c.merchant_id
LEFT JOIN with_lines l ON l.merchant_id = c.merchant_id
WHERE o.merchant_id IS NULL OR l.merchant_id IS NULL
