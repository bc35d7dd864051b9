SELECT category, count(*) AS products, count(*) FILTER (stock_quantity > 0) AS in_stock,
       rpad(repeat('#', 20 * in_stock // products), 20, '.') AS gauge
FROM shop_products
GROUP BY category
