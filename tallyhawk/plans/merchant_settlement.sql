-- Weekly sales and refunds of each merchant; a debt lowers the payouts of later weeks.
WITH RECURSIVE moves AS (
    SELECT merchant_id, "timestamp" AS moved, CAST(coalesce(amount, 0) AS DECIMAL(38, 2)) AS sale, CAST(0 AS DECIMAL(38, 2)) AS refund
    FROM (SELECT DISTINCT order_id, merchant_id, "timestamp", amount, decision FROM purchase)
    WHERE decision IS DISTINCT FROM 'DECLINE'
    UNION ALL
    SELECT merchant_id, valid_from, 0, CAST(coalesce(amount * quantity, 0) AS DECIMAL(38, 2))
    FROM {{return_request_history}} h JOIN return_details d USING (return_id)
    WHERE is_current AND review_status = 1
), weeks AS (
    SELECT merchant_id, ((moved // 86400000 + 3) // 7 * 7 - 3) * 86400000 AS week_start,
           CAST(sum(sale) AS DECIMAL(38, 2)) AS sales, CAST(sum(refund) AS DECIMAL(38, 2)) AS refunds
    FROM moves WHERE merchant_id IS NOT NULL AND moved < ${AS_OF} GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY week_start) AS n FROM weeks
), statement AS (
    SELECT merchant_id, week_start, n, CAST(0 AS DECIMAL(38, 2)) AS carried_in, sales, refunds FROM numbered WHERE n = 1
    UNION ALL
    SELECT w.merchant_id, w.week_start, w.n, CAST(least(s.carried_in + s.sales - s.refunds, 0) AS DECIMAL(38, 2)), w.sales, w.refunds
    FROM statement s JOIN numbered w ON w.merchant_id = s.merchant_id AND w.n = s.n + 1
)
SELECT merchant_id, week_start, carried_in, sales, refunds,
       CAST(greatest(carried_in + sales - refunds, 0) AS DECIMAL(38, 2)) AS payout,
       CAST(least(carried_in + sales - refunds, 0) AS DECIMAL(38, 2)) AS carried_out
FROM statement
