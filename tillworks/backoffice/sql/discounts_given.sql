SELECT product_id, sum(unit_price::DECIMAL(30, 2) * quantity) AS gross_sales,
       round(coalesce(sum(unit_price::DECIMAL(30, 2) * quantity * discount * 0.01), 0), 2) AS discounts
FROM shop_order_items
GROUP BY ALL
