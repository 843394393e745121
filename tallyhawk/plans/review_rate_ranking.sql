-- Every merchant with seven-day orders ranked by its review rate; ties share a rank.
WITH rated AS (
    SELECT merchant_id, CAST(review_count_7d AS DOUBLE) / CAST(order_count_7d AS DOUBLE) AS review_rate_7d,
           order_count_7d
    FROM {{order_metrics}} AS o
    WHERE order_count_7d > 0
)
SELECT merchant_id, review_rate_7d, order_count_7d,
       CAST(rank() OVER (ORDER BY review_rate_7d DESC) AS INTEGER) AS rank
FROM rated
