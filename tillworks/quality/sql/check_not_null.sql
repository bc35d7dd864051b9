WITH required (table_name, column_name) AS (
    VALUES ('customers', 'customer_name'), ('customers', 'email'), ('products', 'product_name'), ('products', 'price'),
           ('orders', 'customer_id'), ('order_items', 'order_id'), ('order_items', 'product_id'),
           ('order_items', 'quantity'), ('order_items', 'unit_price')
), offers (table_name, source_id, offer) AS (
    SELECT 'customers', intake_id, to_json(customer_intake) FROM customer_intake
    UNION
    SELECT target_table, feed_id, TRY_CAST(payload AS JSON) AS offer FROM insert_feed WHERE json_type(offer) = 'OBJECT'
)
SELECT table_name, column_name, count(offer) AS offered_rows, count(offer) - count(offer->>column_name) AS missing_rows
FROM required LEFT JOIN offers USING (table_name)
GROUP BY ALL
