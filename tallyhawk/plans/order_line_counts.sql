-- Distinct own-merchant order lines per merchant, dated by their order.
SELECT merchant_id,
       count(DISTINCT id) FILTER (WHERE "timestamp" >= ${TS_MIN}) AS order_line_count_7d,
       count(DISTINCT id) FILTER (WHERE "timestamp" BETWEEN ${TS_WOW} AND ${TS_MIN}) AS order_line_count_wow,
       count(DISTINCT id) FILTER (WHERE "timestamp" >= ${TS_NOW}) AS order_line_count_now,
       count(DISTINCT id) AS order_line_count_global
FROM {{order_lines}} AS l
GROUP BY merchant_id
