WITH summed AS (
    SELECT (notes = 'DELETED ROW FOR BLOAT' OR status = 'deleted') IS TRUE AS is_copy, total_amount AS stored,
           round(coalesce(sum(unit_price::DECIMAL(30, 2) * quantity * (100 - discount) * 0.01), 0), 2) AS derived
    FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
    GROUP BY order_id, is_copy, stored
), records (table_name, is_copy, amount) AS (
    SELECT 'orders', is_copy, if(abs(derived) >= 100000000, stored, derived) FROM summed
    UNION ALL SELECT 'customers', length(customer_name) > 3 AND right(customer_name, 3) = 'dup', NULL
    FROM shop_customers
    UNION ALL SELECT 'products', false, price FROM shop_products
    UNION ALL SELECT 'order_items', false, unit_price FROM shop_order_items
)
SELECT table_name, count(*) FILTER (NOT is_copy) AS row_count, count(*) FILTER (is_copy) AS rows_deleted,
       (sum(amount) FILTER (NOT is_copy))::DECIMAL(20, 2) AS amount_sum
FROM (SELECT unnest(['customers', 'products', 'orders', 'order_items']) AS table_name)
LEFT JOIN records USING (table_name)
GROUP BY ALL
