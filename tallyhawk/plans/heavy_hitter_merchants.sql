-- Merchants with at least one percent of all orders, with their order count.
WITH counts AS (
    SELECT merchant_id, count(*) AS estimated_orders FROM purchase
    WHERE merchant_id IS NOT NULL GROUP BY merchant_id
)
SELECT merchant_id, estimated_orders FROM counts
WHERE estimated_orders >= 0.01 * (SELECT sum(estimated_orders) FROM counts)
