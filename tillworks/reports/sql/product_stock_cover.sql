WITH sales AS (
    SELECT product_id, stock_quantity,
           coalesce(sum(quantity) FILTER (order_date > TIMESTAMP '2025-05-19'), 0)::BIGINT AS units_30d,
           max(order_date) AS last_ordered
    FROM shop_products LEFT JOIN (shop_order_items JOIN shop_orders USING (order_id)) USING (product_id)
    GROUP BY ALL
)
SELECT product_id, stock_quantity, units_30d,
       CASE WHEN units_30d > 0 THEN stock_quantity::DOUBLE * 30 / units_30d END AS days_of_cover,
       last_ordered
FROM sales
