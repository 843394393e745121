-- Failing checks of purchase rows, one row per order and reason.
SELECT DISTINCT order_id, reason FROM (
    SELECT order_id, 'null_merchant' AS reason FROM purchase WHERE merchant_id IS NULL
    UNION ALL SELECT order_id, 'null_time' FROM purchase WHERE "timestamp" IS NULL
    UNION ALL SELECT order_id, 'future_time' FROM purchase WHERE "timestamp" > ${AS_OF}
    UNION ALL SELECT order_id, 'null_amount' FROM purchase WHERE amount IS NULL
    UNION ALL SELECT order_id, 'negative_amount' FROM purchase WHERE amount < 0
    UNION ALL SELECT order_id, 'bad_decision' FROM purchase
        WHERE decision IS NULL OR decision NOT IN ('APPROVE', 'REVIEW', 'DECLINE')
) AS failures
