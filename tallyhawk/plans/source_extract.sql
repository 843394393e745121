-- Rows landed per source table: every row, nothing filtered.
SELECT 'purchase' AS table_name, count(*) AS rows FROM purchase
UNION ALL SELECT 'cart_item', count(*) FROM cart_item
UNION ALL SELECT 'return_request', count(*) FROM return_request
UNION ALL SELECT 'return_details', count(*) FROM return_details
UNION ALL SELECT 'merchant', count(*) FROM merchant
