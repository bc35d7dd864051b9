SELECT category, sum(stock_quantity)::BIGINT AS units, sum(price::DECIMAL(30, 2) * stock_quantity) AS stock_value
FROM shop_products
WHERE stock_quantity > 0
GROUP BY ALL
