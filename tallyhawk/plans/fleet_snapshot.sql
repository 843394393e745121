-- The wide snapshot for every merchant with orders and own order lines.
SELECT o.merchant_id,
       o.order_count_7d, o.order_count_wow, o.order_count_now, o.order_count_global,
       l.order_line_count_7d, l.order_line_count_wow, l.order_line_count_now, l.order_line_count_global,
       r.return_count_7d, r.return_count_wow, r.return_count_now, r.return_count_global,
       o.order_value_7d, o.order_value_wow, o.order_value_now, o.order_value_global,
       r.return_value_7d, r.return_value_wow, r.return_value_now, r.return_value_global,
       r.approve_count_7d, r.approve_count_wow, r.approve_count_now, r.approve_count_global,
       r.decline_count_7d, r.decline_count_wow, r.decline_count_now, r.decline_count_global,
       CAST(coalesce(r.return_value_7d, 0) AS DOUBLE) / CAST(nullif(o.order_value_7d, 0) AS DOUBLE) AS return_rate_7d,
       CAST(coalesce(r.return_value_wow, 0) AS DOUBLE) / CAST(nullif(o.order_value_wow, 0) AS DOUBLE) AS return_rate_wow,
       CAST(coalesce(r.return_value_now, 0) AS DOUBLE) / CAST(nullif(o.order_value_now, 0) AS DOUBLE) AS return_rate_now,
       CAST(coalesce(r.return_value_global, 0) AS DOUBLE) / CAST(nullif(o.order_value_global, 0) AS DOUBLE) AS return_rate_global,
       o.review_count_7d, o.review_count_wow, o.review_count_now, o.review_count_global,
       CAST(o.review_count_7d AS DOUBLE) / CAST(nullif(o.order_count_7d, 0) AS DOUBLE) AS review_rate_7d,
       CAST(o.review_count_wow AS DOUBLE) / CAST(nullif(o.order_count_wow, 0) AS DOUBLE) AS review_rate_wow,
       CAST(o.review_count_now AS DOUBLE) / CAST(nullif(o.order_count_now, 0) AS DOUBLE) AS review_rate_now,
       CAST(o.review_count_global AS DOUBLE) / CAST(nullif(o.order_count_global, 0) AS DOUBLE) AS review_rate_global,
       CASE WHEN d.merchant_id IS NULL THEN 'Unknown' ELSE d.merchant_name END AS merchant_name
FROM {{order_metrics}} AS o
JOIN {{order_line_counts}} AS l ON l.merchant_id = o.merchant_id
LEFT JOIN {{return_metrics}} AS r ON r.merchant_id = o.merchant_id
LEFT JOIN {{merchant_directory}} AS d ON d.merchant_id = o.merchant_id
