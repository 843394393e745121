-- Formatted report cells for every fleet snapshot merchant and metric.
WITH l AS (
    SELECT m.*, f.merchant_name, m.v_wow - m.v_now AS d
    FROM {{metrics_long}} AS m
    JOIN {{fleet_snapshot}} AS f ON f.merchant_id = m.merchant_id
), raw AS (
    SELECT merchant_id, merchant_name, metric_position, metric,
           CASE WHEN v_now IS NULL THEN 'N/A'
                WHEN metric LIKE '%count%' THEN format('{:,}', CAST(trunc(v_now) AS BIGINT))
                ELSE format('{:,.2f}', v_now) END AS c_now,
           CASE WHEN v_7d IS NULL THEN 'N/A'
                WHEN metric LIKE '%count%' THEN format('{:,}', CAST(trunc(v_7d) AS BIGINT))
                ELSE format('{:,.2f}', v_7d) END AS c_7d,
           CASE WHEN d IS NULL THEN 'N/A'
                WHEN d > 0 THEN '+' || format('{:,.2f}', d)
                WHEN d < 0 THEN '-' || format('{:,.2f}', -d)
                WHEN metric LIKE '%count%' THEN '0'
                ELSE '0.00' END AS c_wow,
           CASE WHEN v_global IS NULL THEN 'N/A'
                WHEN metric LIKE '%count%' THEN format('{:,}', CAST(trunc(v_global) AS BIGINT))
                ELSE format('{:,.2f}', v_global) END AS c_global
    FROM l
)
SELECT merchant_id,
       coalesce(merchant_name, 'N/A') || ' (Merchant ID: ' || CAST(merchant_id AS VARCHAR) || ')' AS heading,
       metric_position,
       CASE metric
           WHEN 'order_count' THEN 'Order Count'
           WHEN 'order_line_count' THEN 'Order Line Count'
           WHEN 'return_count' THEN 'Return Count'
           WHEN 'order_value' THEN 'Order Value'
           WHEN 'return_value' THEN 'Return Value'
           WHEN 'approve_count' THEN 'Approve Count'
           WHEN 'decline_count' THEN 'Decline Count'
           WHEN 'return_rate' THEN 'Return Rate'
           WHEN 'review_count' THEN 'Review Count'
           WHEN 'review_rate' THEN 'Review Rate' END AS label,
       CASE WHEN metric LIKE '%rate%' AND regexp_full_match(c_now, '[0-9.,]*[0-9][0-9.,]*') THEN c_now || '%'
            WHEN metric LIKE '%value%' AND regexp_full_match(c_now, '[0-9.,]*[0-9][0-9.,]*') THEN '$' || c_now
            ELSE c_now END AS last_24_hours,
       CASE WHEN metric LIKE '%rate%' AND regexp_full_match(c_7d, '[0-9.,]*[0-9][0-9.,]*') THEN c_7d || '%'
            WHEN metric LIKE '%value%' AND regexp_full_match(c_7d, '[0-9.,]*[0-9][0-9.,]*') THEN '$' || c_7d
            ELSE c_7d END AS last_7_days,
       CASE WHEN metric LIKE '%rate%' AND regexp_full_match(c_wow, '[0-9.,]*[0-9][0-9.,]*') THEN c_wow || '%'
            WHEN metric LIKE '%value%' AND regexp_full_match(c_wow, '[0-9.,]*[0-9][0-9.,]*') THEN '$' || c_wow
            ELSE c_wow END AS wow_delta,
       CASE WHEN metric LIKE '%rate%' AND regexp_full_match(c_global, '[0-9.,]*[0-9][0-9.,]*') THEN c_global || '%'
            WHEN metric LIKE '%value%' AND regexp_full_match(c_global, '[0-9.,]*[0-9][0-9.,]*') THEN '$' || c_global
            ELSE c_global END AS lifetime
FROM raw
