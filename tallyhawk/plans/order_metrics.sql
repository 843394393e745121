-- One row per merchant and time span, then the spans side by side.
WITH spans(span, low, high) AS (
    VALUES ('now', ${TS_NOW}, 9223372036854775807), ('7d', ${TS_MIN}, 9223372036854775807),
           ('wow', ${TS_WOW}, ${TS_MIN}), ('global', NULL, NULL)
),
per_span AS (
    SELECT merchant_id, span, count(*) AS orders, sum(amount) AS worth,
           coalesce(sum(CASE decision WHEN 'REVIEW' THEN 1 END), 0)::BIGINT AS reviews
    FROM purchase JOIN spans ON low IS NULL OR "timestamp" BETWEEN low AND high
    WHERE merchant_id IS NOT NULL
    GROUP BY merchant_id, span
)
SELECT merchant_id,
       coalesce(max(orders) FILTER (WHERE span = '7d'), 0) AS order_count_7d,
       coalesce(max(orders) FILTER (WHERE span = 'wow'), 0) AS order_count_wow,
       coalesce(max(orders) FILTER (WHERE span = 'now'), 0) AS order_count_now,
       coalesce(max(orders) FILTER (WHERE span = 'global'), 0) AS order_count_global,
       CAST(max(worth) FILTER (WHERE span = '7d') AS DECIMAL(38,2)) AS order_value_7d,
       CAST(max(worth) FILTER (WHERE span = 'wow') AS DECIMAL(38,2)) AS order_value_wow,
       CAST(max(worth) FILTER (WHERE span = 'now') AS DECIMAL(38,2)) AS order_value_now,
       CAST(max(worth) FILTER (WHERE span = 'global') AS DECIMAL(38,2)) AS order_value_global,
       coalesce(max(reviews) FILTER (WHERE span = '7d'), 0) AS review_count_7d,
       coalesce(max(reviews) FILTER (WHERE span = 'wow'), 0) AS review_count_wow,
       coalesce(max(reviews) FILTER (WHERE span = 'now'), 0) AS review_count_now,
       coalesce(max(reviews) FILTER (WHERE span = 'global'), 0) AS review_count_global
FROM per_span
GROUP BY merchant_id
