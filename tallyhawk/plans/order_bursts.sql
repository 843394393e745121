-- Three or more orders of a customer with at most an hour between neighbours.
WITH orders AS (
    SELECT DISTINCT order_id, customer_id, "timestamp" AS t, merchant_id, amount, decision
    FROM purchase WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL
), marked AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY customer_id ORDER BY t) > 3600000, true) AS begins FROM orders
), numbered AS (
    SELECT *, count(*) FILTER (WHERE begins)
              OVER (PARTITION BY customer_id ORDER BY t, begins DESC, order_id ROWS UNBOUNDED PRECEDING) AS burst
    FROM marked
)
SELECT customer_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS orders,
       count(DISTINCT merchant_id) AS merchants, CAST(sum(amount) AS DECIMAL(38,2)) AS order_value,
       count(*) FILTER (WHERE decision = 'REVIEW') AS review_count
FROM numbered GROUP BY customer_id, burst HAVING count(*) >= 3
