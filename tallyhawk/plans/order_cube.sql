-- Orders by merchant, decision and weekday with every subtotal.
SELECT merchant_id, decision, weekday,
       grouping(merchant_id) = 1 AS all_merchants, grouping(decision) = 1 AS all_decisions, grouping(weekday) = 1 AS all_weekdays,
       count(*) AS orders, CAST(sum(amount) AS DECIMAL(38, 2)) AS order_value, count(DISTINCT customer_id) AS customers
FROM (
    SELECT merchant_id, decision, customer_id, amount,
           CAST(isodow(make_timestamp("timestamp" * 1000)) AS INTEGER) AS weekday
    FROM purchase WHERE merchant_id IS NOT NULL
)
GROUP BY CUBE (merchant_id, decision, weekday)
