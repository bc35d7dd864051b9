SELECT product_id, product_name, category, price
FROM shop_products
WHERE category IS NOT NULL
WINDOW peers AS (PARTITION BY category)
QUALIFY price * count(*) OVER peers > sum(price) OVER peers
