WITH delivered AS (
    SELECT DISTINCT feed_id, TRY_CAST(payload AS JSON) AS offer FROM insert_feed WHERE target_table = 'order_items'
), offered AS (
    SELECT feed_id, json_type(offer) AS kind, offer->>'order_id' AS order_text, offer->>'product_id' AS product_text,
           offer->>'quantity' AS quantity_text, offer->>'unit_price' AS price_text,
           if(json_exists(offer, 'discount'), offer->>'discount', '0') AS discount_text,
           round(TRY_CAST(price_text AS DECIMAL(38, 18)), 2) AS price,
           round(TRY_CAST(discount_text AS DECIMAL(38, 18)), 2) AS percent_off
    FROM delivered
), judged AS (
    SELECT *,
           CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN (order_text || product_text || quantity_text || price_text) IS NULL THEN 'not_null'
                WHEN order_text IS DISTINCT FROM TRY_CAST(order_text AS BIGINT)::VARCHAR
                  OR product_text IS DISTINCT FROM TRY_CAST(product_text AS BIGINT)::VARCHAR
                  OR quantity_text IS DISTINCT FROM TRY_CAST(quantity_text AS INT)::VARCHAR
                  OR price IS NULL OR abs(price) >= 100000000
                  OR (discount_text IS NOT NULL AND percent_off IS NULL) OR abs(percent_off) >= 1000 THEN 'bad_value'
                ELSE 'loaded'
           END AS outcome
    FROM offered
)
SELECT feed_id, outcome,
       (SELECT coalesce(max(order_item_id), 0) FROM shop_order_items)
           + row_number() OVER (ORDER BY feed_id) AS order_item_id,
       order_text::BIGINT AS order_id, product_text::BIGINT AS product_id, quantity_text::INT AS quantity,
       price::DECIMAL(10, 2) AS unit_price, percent_off::DECIMAL(5, 2) AS discount
FROM judged
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT feed_id, outcome FROM judged WHERE outcome <> 'loaded'
