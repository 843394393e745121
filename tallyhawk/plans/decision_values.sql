-- Every stored decision spelling with its rows and orders.
SELECT decision, count(*) AS rows, count(DISTINCT order_id) AS orders,
       coalesce(decision = 'REVIEW', false) AS counted_as_review,
       coalesce(decision IN ('APPROVE', 'REVIEW', 'DECLINE'), false) AS valid
FROM purchase
GROUP BY decision
