-- Count and value metrics whose last 24 hours moved by more than half of the week-ago value.
WITH filled AS (
    SELECT *, coalesce(v_now, 0) AS n, coalesce(v_wow, 0) AS w,
           CASE WHEN metric LIKE '%count%' THEN 10 WHEN metric LIKE '%value%' THEN 100 END AS least_volume
    FROM {{metrics_long}} AS l
)
SELECT merchant_id, metric_position, metric, v_now, v_wow, (n - w) / nullif(w, 0) AS relative_change,
       CASE WHEN n > w THEN 'up' ELSE 'down' END AS direction
FROM filled
WHERE (n >= least_volume OR w >= least_volume) AND abs(n - w) > 0.5 * w
