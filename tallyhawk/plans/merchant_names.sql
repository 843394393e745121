-- One display name per distinct watched merchant id.
SELECT w.merchant_id,
       CASE WHEN d.merchant_id IS NULL THEN 'Unknown' ELSE d.merchant_name END AS merchant_name
FROM (SELECT DISTINCT merchant_id FROM {{watchlist_parse}} AS x) AS w
LEFT JOIN {{merchant_directory}} AS d ON d.merchant_id = w.merchant_id
