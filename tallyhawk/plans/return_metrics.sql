-- Openings and decisions per merchant and time span, each dated by its own time, then side by side.
WITH spans(span, low, high) AS (
    VALUES ('now', ${TS_NOW}, 9223372036854775807), ('7d', ${TS_MIN}, 9223372036854775807),
           ('wow', ${TS_WOW}, ${TS_MIN}), ('global', NULL, NULL)
),
lines AS (SELECT * FROM {{return_lines}} AS l WHERE merchant_id IS NOT NULL),
per_span AS (
    SELECT merchant_id, span, count(DISTINCT return_id) AS opened, sum(line_value) AS worth,
           NULL::BIGINT AS approved, NULL::BIGINT AS declined
    FROM lines JOIN spans ON low IS NULL OR initiated_at BETWEEN low AND high
    GROUP BY merchant_id, span
    UNION ALL
    SELECT merchant_id, span, NULL, NULL, sum((review_status = 1)::INT)::BIGINT, sum((review_status = 2)::INT)::BIGINT
    FROM lines JOIN spans ON low IS NULL OR updated_at BETWEEN low AND high
    GROUP BY merchant_id, span
)
SELECT merchant_id,
       coalesce(max(opened) FILTER (WHERE span = '7d'), 0) AS return_count_7d,
       coalesce(max(opened) FILTER (WHERE span = 'wow'), 0) AS return_count_wow,
       coalesce(max(opened) FILTER (WHERE span = 'now'), 0) AS return_count_now,
       coalesce(max(opened) FILTER (WHERE span = 'global'), 0) AS return_count_global,
       CAST(max(worth) FILTER (WHERE span = '7d') AS DECIMAL(38,2)) AS return_value_7d,
       CAST(max(worth) FILTER (WHERE span = 'wow') AS DECIMAL(38,2)) AS return_value_wow,
       CAST(max(worth) FILTER (WHERE span = 'now') AS DECIMAL(38,2)) AS return_value_now,
       CAST(max(worth) FILTER (WHERE span = 'global') AS DECIMAL(38,2)) AS return_value_global,
       coalesce(max(approved) FILTER (WHERE span = '7d'), 0) AS approve_count_7d,
       coalesce(max(approved) FILTER (WHERE span = 'wow'), 0) AS approve_count_wow,
       coalesce(max(approved) FILTER (WHERE span = 'now'), 0) AS approve_count_now,
       coalesce(max(approved) FILTER (WHERE span = 'global'), 0) AS approve_count_global,
       coalesce(max(declined) FILTER (WHERE span = '7d'), 0) AS decline_count_7d,
       coalesce(max(declined) FILTER (WHERE span = 'wow'), 0) AS decline_count_wow,
       coalesce(max(declined) FILTER (WHERE span = 'now'), 0) AS decline_count_now,
       coalesce(max(declined) FILTER (WHERE span = 'global'), 0) AS decline_count_global
FROM per_span
GROUP BY merchant_id
