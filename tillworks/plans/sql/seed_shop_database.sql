WITH work (table_name, generated, copied, updated) AS (
    SELECT 'customers', count(*), count(*) // 2, count(*) // 5 FROM shop_customers
    UNION ALL SELECT 'products', count(*), 0, 0 FROM shop_products
    UNION ALL SELECT 'orders', count(*), count(*) // 2, count(*) // 2 + count(*) // 4 FROM shop_orders
    UNION ALL SELECT 'order_items', count(*), 0, 0 FROM shop_order_items
)
SELECT table_name, generated + copied AS rows_inserted, updated AS rows_updated, copied AS rows_deleted,
       generated AS row_count, generated + copied + 1 AS next_id
FROM work
