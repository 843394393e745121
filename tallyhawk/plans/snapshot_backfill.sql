-- The fleet snapshot recomputed at every UTC midnight from 2025-09-02 to 2025-12-01.
WITH days AS (
    SELECT CAST(g AS DATE) AS as_of_date, epoch_ms(g) AS t
    FROM generate_series(TIMESTAMP '2025-09-02', TIMESTAMP '2025-12-01', INTERVAL 1 DAY) AS s(g)
), o AS (
    SELECT d.as_of_date, p.merchant_id,
           count(*) FILTER (WHERE p."timestamp" >= d.t - 604800000) AS order_count_7d,
           count(*) FILTER (WHERE p."timestamp" BETWEEN d.t - 691200000 AND d.t - 604800000) AS order_count_wow,
           count(*) FILTER (WHERE p."timestamp" >= d.t - 86400000) AS order_count_now,
           count(*) AS order_count_global,
           CAST(sum(p.amount) FILTER (WHERE p."timestamp" >= d.t - 604800000) AS DECIMAL(38,2)) AS order_value_7d,
           CAST(sum(p.amount) FILTER (WHERE p."timestamp" BETWEEN d.t - 691200000 AND d.t - 604800000) AS DECIMAL(38,2)) AS order_value_wow,
           CAST(sum(p.amount) FILTER (WHERE p."timestamp" >= d.t - 86400000) AS DECIMAL(38,2)) AS order_value_now,
           CAST(sum(p.amount) AS DECIMAL(38,2)) AS order_value_global,
           count(*) FILTER (WHERE p."timestamp" >= d.t - 604800000 AND p.decision = 'REVIEW') AS review_count_7d,
           count(*) FILTER (WHERE p."timestamp" BETWEEN d.t - 691200000 AND d.t - 604800000 AND p.decision = 'REVIEW') AS review_count_wow,
           count(*) FILTER (WHERE p."timestamp" >= d.t - 86400000 AND p.decision = 'REVIEW') AS review_count_now,
           count(*) FILTER (WHERE p.decision = 'REVIEW') AS review_count_global
    FROM days d CROSS JOIN purchase p
    WHERE p.merchant_id IS NOT NULL
    GROUP BY d.as_of_date, p.merchant_id
), l AS (
    SELECT d.as_of_date, x.merchant_id,
           count(DISTINCT x.id) FILTER (WHERE x."timestamp" >= d.t - 604800000) AS order_line_count_7d,
           count(DISTINCT x.id) FILTER (WHERE x."timestamp" BETWEEN d.t - 691200000 AND d.t - 604800000) AS order_line_count_wow,
           count(DISTINCT x.id) FILTER (WHERE x."timestamp" >= d.t - 86400000) AS order_line_count_now,
           count(DISTINCT x.id) AS order_line_count_global
    FROM days d CROSS JOIN {{order_lines}} AS x
    GROUP BY d.as_of_date, x.merchant_id
), r AS (
    SELECT d.as_of_date, x.merchant_id,
           count(DISTINCT x.return_id) FILTER (WHERE x.initiated_at >= d.t - 604800000) AS return_count_7d,
           count(DISTINCT x.return_id) FILTER (WHERE x.initiated_at BETWEEN d.t - 691200000 AND d.t - 604800000) AS return_count_wow,
           count(DISTINCT x.return_id) FILTER (WHERE x.initiated_at >= d.t - 86400000) AS return_count_now,
           count(DISTINCT x.return_id) AS return_count_global,
           CAST(sum(x.line_value) FILTER (WHERE x.initiated_at >= d.t - 604800000) AS DECIMAL(38,2)) AS return_value_7d,
           CAST(sum(x.line_value) FILTER (WHERE x.initiated_at BETWEEN d.t - 691200000 AND d.t - 604800000) AS DECIMAL(38,2)) AS return_value_wow,
           CAST(sum(x.line_value) FILTER (WHERE x.initiated_at >= d.t - 86400000) AS DECIMAL(38,2)) AS return_value_now,
           CAST(sum(x.line_value) AS DECIMAL(38,2)) AS return_value_global,
           count(*) FILTER (WHERE x.updated_at >= d.t - 604800000 AND x.review_status = 1) AS approve_count_7d,
           count(*) FILTER (WHERE x.updated_at BETWEEN d.t - 691200000 AND d.t - 604800000 AND x.review_status = 1) AS approve_count_wow,
           count(*) FILTER (WHERE x.updated_at >= d.t - 86400000 AND x.review_status = 1) AS approve_count_now,
           count(*) FILTER (WHERE x.review_status = 1) AS approve_count_global,
           count(*) FILTER (WHERE x.updated_at >= d.t - 604800000 AND x.review_status = 2) AS decline_count_7d,
           count(*) FILTER (WHERE x.updated_at BETWEEN d.t - 691200000 AND d.t - 604800000 AND x.review_status = 2) AS decline_count_wow,
           count(*) FILTER (WHERE x.updated_at >= d.t - 86400000 AND x.review_status = 2) AS decline_count_now,
           count(*) FILTER (WHERE x.review_status = 2) AS decline_count_global
    FROM days d CROSS JOIN {{return_lines}} AS x
    WHERE x.merchant_id IS NOT NULL
    GROUP BY d.as_of_date, x.merchant_id
)
SELECT o.as_of_date, o.merchant_id,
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
       CASE WHEN n.merchant_id IS NULL THEN 'Unknown' ELSE n.merchant_name END AS merchant_name
FROM o
JOIN l ON l.as_of_date = o.as_of_date AND l.merchant_id = o.merchant_id
LEFT JOIN r ON r.as_of_date = o.as_of_date AND r.merchant_id = o.merchant_id
LEFT JOIN {{merchant_directory}} AS n ON n.merchant_id = o.merchant_id
