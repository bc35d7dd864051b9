WITH delivered AS (
    SELECT DISTINCT feed_id, TRY_CAST(payload AS JSON) AS offer FROM insert_feed WHERE target_table = 'products'
), offered AS (
    SELECT feed_id, json_type(offer) AS kind, offer->>'product_name' AS product_name, offer->>'category' AS category,
           offer->>'price' AS price_text, round(TRY_CAST(price_text AS DECIMAL(38, 18)), 2) AS price,
           if(json_exists(offer, 'stock_quantity'), offer->>'stock_quantity', '0') AS stock, offer->>'sku' AS sku
    FROM delivered
), checked AS (
    SELECT *,
           CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN product_name IS NULL OR price_text IS NULL THEN 'not_null'
                WHEN price IS NULL OR abs(price) >= 100000000
                  OR stock IS DISTINCT FROM TRY_CAST(stock AS INT)::VARCHAR THEN 'bad_value'
                WHEN length(product_name) > 255 OR length(category) > 100 OR length(sku) > 50 THEN 'too_long'
           END AS fault
    FROM offered
), judged AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN sku IS NULL THEN 'loaded'
                WHEN sku IN (SELECT sku FROM shop_products)
                  OR row_number() OVER (PARTITION BY sku, fault ORDER BY feed_id) > 1 THEN 'duplicate'
                ELSE 'loaded'
           END AS outcome
    FROM checked
)
SELECT feed_id, outcome,
       (SELECT coalesce(max(product_id), 0) FROM shop_products) + row_number() OVER (ORDER BY feed_id) AS product_id,
       product_name, category, price::DECIMAL(10, 2) AS price, stock::INT AS stock_quantity, sku
FROM judged
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT feed_id, outcome FROM judged WHERE outcome <> 'loaded'
