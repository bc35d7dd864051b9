SELECT product_id, round(price * 1.0725, 2)::DECIMAL(12, 2) AS gross_price, '$' || gross_price AS tag FROM shop_products
