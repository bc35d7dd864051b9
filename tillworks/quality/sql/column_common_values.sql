WITH records (table_name, record, table_rows) AS (
    SELECT 'customers', to_json(shop_customers), count(*) OVER () FROM shop_customers
    UNION ALL SELECT 'products', to_json(shop_products), count(*) OVER () FROM shop_products
    UNION ALL SELECT 'orders', to_json(shop_orders), count(*) OVER () FROM shop_orders
    UNION ALL SELECT 'order_items', to_json(shop_order_items), count(*) OVER () FROM shop_order_items
), counted AS (
    SELECT table_name, table_rows, column_name, record->>column_name AS common_value,
           TRY_CAST((record->column_name)::TEXT AS BIGINT) AS as_number, count(*) AS row_count
    FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
    WHERE column_name NOT IN ('order_date', 'created_at', 'updated_at',
                              'price', 'total_amount', 'unit_price', 'discount')
    GROUP BY ALL
)
SELECT table_name, column_name,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY row_count DESC, as_number, common_value))::INT
           AS position,
       common_value, row_count, row_count / table_rows AS frequency
FROM counted
WHERE common_value IS NOT NULL AND row_count > 1
QUALIFY position <= 10
