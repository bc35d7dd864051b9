WITH limits (table_name, column_name, kind, bound) AS (
    VALUES ('customers', 'customer_name', 'text', 255), ('customers', 'email', 'text', 255),
           ('customers', 'phone', 'text', 50), ('customers', 'city', 'text', 100),
           ('customers', 'state', 'text', 50), ('customers', 'zip_code', 'text', 20),
           ('products', 'product_name', 'text', 255), ('products', 'category', 'text', 100),
           ('products', 'price', 'decimal', 100000000), ('products', 'stock_quantity', 'integer', NULL),
           ('products', 'sku', 'text', 50),
           ('orders', 'status', 'text', 50), ('orders', 'total_amount', 'decimal', 100000000),
           ('orders', 'payment_method', 'text', 50), ('orders', 'shipping_method', 'text', 50),
           ('order_items', 'quantity', 'integer', NULL), ('order_items', 'unit_price', 'decimal', 100000000),
           ('order_items', 'discount', 'decimal', 1000)
), offers (table_name, source_id, offer) AS (
    SELECT 'customers', intake_id, to_json(customer_intake) FROM customer_intake
    UNION
    SELECT target_table, feed_id, TRY_CAST(payload AS JSON) AS offer FROM insert_feed WHERE json_type(offer) = 'OBJECT'
), offered AS (
    SELECT *, offer->>column_name AS given FROM offers JOIN limits USING (table_name)
)
SELECT table_name, source_id, column_name, if(kind = 'text', 'too_long', 'bad_number') AS problem
FROM offered
WHERE given IS NOT NULL
  AND CASE kind WHEN 'text' THEN length(given) <= bound
                WHEN 'integer' THEN given = TRY_CAST(given AS INT)::VARCHAR
                ELSE abs(round(TRY_CAST(given AS DECIMAL(38, 18)), 2)) < bound
      END IS NOT TRUE
