-- Week-over-week change per merchant and metric: week-ago value minus last 24 hours.
SELECT merchant_id, metric_position, metric, v_wow - v_now AS wow_delta
FROM {{metrics_long}} AS l
