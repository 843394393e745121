-- The fleet snapshot as one row per merchant and metric, windows as doubles.
WITH f AS {{fleet_snapshot}}
SELECT merchant_id, CAST(1 AS INTEGER) AS metric_position, 'order_count' AS metric, CAST(order_count_now AS DOUBLE) AS v_now, CAST(order_count_7d AS DOUBLE) AS v_7d, CAST(order_count_wow AS DOUBLE) AS v_wow, CAST(order_count_global AS DOUBLE) AS v_global FROM f
UNION ALL
SELECT merchant_id, CAST(2 AS INTEGER) AS metric_position, 'order_line_count' AS metric, CAST(order_line_count_now AS DOUBLE) AS v_now, CAST(order_line_count_7d AS DOUBLE) AS v_7d, CAST(order_line_count_wow AS DOUBLE) AS v_wow, CAST(order_line_count_global AS DOUBLE) AS v_global FROM f
UNION ALL
SELECT merchant_id, CAST(3 AS INTEGER) AS metric_position, 'return_count' AS metric, CAST(return_count_now AS DOUBLE) AS v_now, CAST(return_count_7d AS DOUBLE) AS v_7d, CAST(return_count_wow AS DOUBLE) AS v_wow, CAST(return_count_global AS DOUBLE) AS v_global FROM f
UNION ALL
SELECT merchant_id, CAST(4 AS INTEGER) AS metric_position, 'order_value' AS metric, CAST(order_value_now AS DOUBLE) AS v_now, CAST(order_value_7d AS DOUBLE) AS v_7d, CAST(order_value_wow AS DOUBLE) AS v_wow, CAST(order_value_global AS DOUBLE) AS v_global FROM f
UNION ALL
SELECT merchant_id, CAST(5 AS INTEGER) AS metric_position, 'return_value' AS metric, CAST(return_value_now AS DOUBLE) AS v_now, CAST(return_value_7d AS DOUBLE) AS v_7d, CAST(return_value_wow AS DOUBLE) AS v_wow, CAST(return_value_global AS DOUBLE) AS v_global FROM f
UNION ALL
SELECT merchant_id, CAST(6 AS INTEGER) AS metric_position, 'approve_count' AS metric, CAST(approve_count_now AS DOUBLE) AS v_now, CAST(approve_count_7d AS DOUBLE) AS v_7d, CAST(approve_count_wow AS DOUBLE) AS v_wow, CAST(approve_count_global AS DOUBLE) AS v_global FROM f
UNION ALL
SELECT merchant_id, CAST(7 AS INTEGER) AS metric_position, 'decline_count' AS metric, CAST(decline_count_now AS DOUBLE) AS v_now, CAST(decline_count_7d AS DOUBLE) AS v_7d, CAST(decline_count_wow AS DOUBLE) AS v_wow, CAST(decline_count_global AS DOUBLE) AS v_global FROM f
UNION ALL
SELECT merchant_id, CAST(8 AS INTEGER) AS metric_position, 'return_rate' AS metric, CAST(return_rate_now AS DOUBLE) AS v_now, CAST(return_rate_7d AS DOUBLE) AS v_7d, CAST(return_rate_wow AS DOUBLE) AS v_wow, CAST(return_rate_global AS DOUBLE) AS v_global FROM f
UNION ALL
SELECT merchant_id, CAST(9 AS INTEGER) AS metric_position, 'review_count' AS metric, CAST(review_count_now AS DOUBLE) AS v_now, CAST(review_count_7d AS DOUBLE) AS v_7d, CAST(review_count_wow AS DOUBLE) AS v_wow, CAST(review_count_global AS DOUBLE) AS v_global FROM f
UNION ALL
SELECT merchant_id, CAST(10 AS INTEGER) AS metric_position, 'review_rate' AS metric, CAST(review_rate_now AS DOUBLE) AS v_now, CAST(review_rate_7d AS DOUBLE) AS v_7d, CAST(review_rate_wow AS DOUBLE) AS v_wow, CAST(review_rate_global AS DOUBLE) AS v_global FROM f
