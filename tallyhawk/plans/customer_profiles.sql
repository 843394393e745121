-- One profile per customer, with its fifth of all customers by recency, frequency and value.
WITH orders AS (
    SELECT DISTINCT order_id, customer_id, merchant_id, "timestamp" AS ordered, amount, decision
    FROM purchase WHERE customer_id IS NOT NULL AND "timestamp" <= ${AS_OF}
), mains AS (
    SELECT customer_id, merchant_id FROM orders WHERE merchant_id IS NOT NULL GROUP BY customer_id, merchant_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, merchant_id) = 1
), profiles AS (
    SELECT customer_id, count(*) AS orders, count(DISTINCT merchant_id) AS merchants,
           CAST(sum(amount) AS DECIMAL(38, 2)) AS order_value, count(*) FILTER (decision = 'REVIEW') AS review_count,
           min(ordered) AS first_order_at, max(ordered) AS last_order_at
    FROM orders GROUP BY customer_id
)
SELECT p.customer_id, orders, merchants, order_value, review_count, first_order_at, last_order_at, m.merchant_id AS main_merchant,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_at DESC NULLS LAST) - 1) // count(*) OVER () AS INTEGER) AS recency_class,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders DESC) - 1) // count(*) OVER () AS INTEGER) AS frequency_class,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_value DESC NULLS LAST) - 1) // count(*) OVER () AS INTEGER) AS value_class
FROM profiles p LEFT JOIN mains m ON m.customer_id = p.customer_id
