WITH holders (column_name, key_value, stored) AS (
    SELECT 'email', email, true FROM shop_customers
    UNION ALL SELECT 'email', email, false FROM (SELECT DISTINCT * FROM customer_intake)
    UNION ALL SELECT 'sku', sku, true FROM shop_products
    UNION ALL SELECT 'sku', TRY_CAST(payload AS JSON)->>'sku', false
              FROM (SELECT DISTINCT * FROM insert_feed WHERE target_table = 'products')
)
SELECT column_name, key_value, count(*) FILTER (stored) AS stored_rows, count(*) FILTER (NOT stored) AS offered_rows
FROM holders
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
