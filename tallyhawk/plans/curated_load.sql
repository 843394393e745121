-- What becomes of every raw row: the clean tables keep it, or it is replaced, has no merchant, or is an orphan.
WITH orders AS (
    SELECT order_id, any_value(merchant_id) IS NOT NULL AS kept FROM purchase GROUP BY order_id
), lines AS (
    SELECT id, any_value(purchase_order) AS purchase_order, any_value(merchant_id) AS merchant_id FROM cart_item GROUP BY id
), delivered AS (
    SELECT return_id, merchant_id, initiated_at, updated_at, review_status,
           CAST(NULL AS TIMESTAMPTZ) AS extracted_at, 'return_request' AS origin
    FROM return_request
    UNION ALL
    SELECT return_id, merchant_id, initiated_at, updated_at, review_status, extracted_at, 'return_updates' FROM return_updates
), requests AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (
        PARTITION BY return_id
        ORDER BY updated_at DESC NULLS LAST, origin DESC, extracted_at DESC NULLS LAST, review_status DESC NULLS LAST,
                 merchant_id DESC NULLS LAST, initiated_at DESC NULLS LAST) = 1
), judged AS (
    SELECT 'purchase' AS table_name, CASE WHEN kept THEN 'kept' ELSE 'no_merchant' END AS outcome FROM orders
    UNION ALL
    SELECT 'cart_item', CASE WHEN merchant_id IS NULL THEN 'no_merchant' WHEN coalesce(o.kept, false) THEN 'kept' ELSE 'orphan' END
    FROM lines l LEFT JOIN orders o ON o.order_id = l.purchase_order
    UNION ALL
    SELECT origin, CASE WHEN merchant_id IS NULL THEN 'no_merchant' ELSE 'kept' END FROM requests
    UNION ALL
    SELECT 'return_details', CASE WHEN r.merchant_id IS NULL THEN 'orphan' ELSE 'kept' END
    FROM return_details d LEFT JOIN requests r ON r.return_id = d.return_id
    UNION ALL
    SELECT DISTINCT ON (id) 'merchant', 'kept' FROM merchant
), raw AS (
    SELECT 'purchase' AS table_name, count(*) AS n FROM purchase UNION ALL
    SELECT 'cart_item', count(*) FROM cart_item UNION ALL
    SELECT 'return_request', count(*) FROM return_request UNION ALL
    SELECT 'return_updates', count(*) FROM return_updates UNION ALL
    SELECT 'merchant', count(*) FROM merchant
), left_over AS (
    SELECT table_name, 'replaced' AS outcome, any_value(n) - count(outcome) AS "rows"
    FROM raw LEFT JOIN judged USING (table_name) GROUP BY table_name
)
SELECT table_name, outcome, count(*) AS "rows" FROM judged GROUP BY table_name, outcome
UNION ALL
SELECT * FROM left_over WHERE "rows" > 0
