WITH cells(table_name, texts, others) AS (
    SELECT 'customers', [customer_name, email, phone, address, city, state, zip_code, country], [customer_id::VARCHAR,
           strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')] FROM
           shop_customers
    UNION ALL
    SELECT 'products', [product_name, category, description, sku], [product_id::VARCHAR, price::VARCHAR,
           stock_quantity::VARCHAR, strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), strftime(updated_at,
           '%Y-%m-%d %H:%M:%S.%f')] FROM shop_products
    UNION ALL
    SELECT 'orders', [status, shipping_address, billing_address, payment_method, shipping_method, notes],
           [order_id::VARCHAR, customer_id::VARCHAR, strftime(order_date, '%Y-%m-%d %H:%M:%S.%f'),
           total_amount::VARCHAR, strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), strftime(updated_at,
           '%Y-%m-%d %H:%M:%S.%f')] FROM shop_orders
    UNION ALL
    SELECT 'order_items', [], [order_item_id::VARCHAR, order_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR,
           unit_price::VARCHAR, discount::VARCHAR] FROM shop_order_items
    UNION ALL
    SELECT 'audit_log', [table_name, operation, user_name, old_data, new_data], [audit_id::VARCHAR,
           strftime(logged_at, '%Y-%m-%d %H:%M:%S.%f')] FROM audit_log
), measured AS (
    SELECT table_name, len(texts || others) AS width, width - list_count(texts || others) AS nulls,
           coalesce(array_to_string(texts, ''), '') AS text,
           width + 2 * nulls + strlen(array_to_string(texts || others, ''))
               + len(regexp_extract_all(text, '[\\\t\n\r]')) AS line_bytes
    FROM cells
)
SELECT table_name, coalesce(sum(line_bytes), 0)::BIGINT AS dump_bytes, count(width) AS row_count,
       coalesce(sum(nulls), 0)::BIGINT AS null_cells, coalesce(sum(length(text)), 0)::BIGINT AS text_chars,
       0::BIGINT AS differing_rows
FROM (VALUES ('customers'), ('products'), ('orders'), ('order_items'), ('audit_log')) names(table_name)
LEFT JOIN measured USING (table_name)
GROUP BY table_name
