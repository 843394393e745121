-- Merchant pairs that share at least a twentieth of the customers that either has.
WITH bought AS (
    SELECT DISTINCT merchant_id, customer_id FROM purchase WHERE merchant_id IS NOT NULL AND customer_id IS NOT NULL
), sizes AS (
    SELECT merchant_id, count(*) AS size FROM bought GROUP BY merchant_id
), shared AS (
    SELECT a.merchant_id AS merchant_a, b.merchant_id AS merchant_b, count(*) AS shared_customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.merchant_id < b.merchant_id
    GROUP BY ALL
)
SELECT merchant_a, merchant_b, shared_customers, CAST(a.size + b.size - shared_customers AS BIGINT) AS all_customers,
       shared_customers / (a.size + b.size - shared_customers) AS overlap
FROM shared JOIN sizes a ON a.merchant_id = merchant_a JOIN sizes b ON b.merchant_id = merchant_b
WHERE 20 * shared_customers >= a.size + b.size - shared_customers
