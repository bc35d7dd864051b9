SELECT 'order_analysis' AS object_name, count(DISTINCT later.order_id) AS row_count, count(sooner.order_id) AS figure
FROM shop_orders later
LEFT JOIN shop_orders sooner ON sooner.customer_id = later.customer_id AND sooner.order_date < later.order_date
WHERE later.status = 'completed'
UNION ALL
SELECT 'customer_summary', count(DISTINCT customer_id), count(order_id)
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
UNION ALL
SELECT 'customer_order_patterns', count(DISTINCT customer_id),
       count(DISTINCT customer_id || ' ' || yearweek(order_date))
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
UNION ALL
SELECT 'sales_summary', count(DISTINCT coalesce(strftime(order_date, '%Y-%m'), 'undated')), count(*)
FROM shop_orders
WHERE status = 'completed'
UNION ALL
SELECT 'audit_log', count(*), count(new_data) FROM audit_log
