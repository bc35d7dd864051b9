WITH delivered AS (
    SELECT DISTINCT feed_id, received_at, TRY_CAST(payload AS JSON) AS offer
    FROM insert_feed WHERE target_table = 'orders'
), offered AS (
    SELECT feed_id, json_type(offer) AS kind, offer->>'customer_id' AS customer, offer->>'order_date' AS date_text,
           if(json_exists(offer, 'order_date'), try_strptime(date_text, '%Y-%m-%d %H:%M:%S'), received_at)
               AS order_date,
           if(json_exists(offer, 'status'), offer->>'status', 'pending') AS status,
           offer->>'total_amount' AS amount_text, round(TRY_CAST(amount_text AS DECIMAL(38, 18)), 2) AS amount,
           offer->>'payment_method' AS payment_method, offer->>'shipping_method' AS shipping_method,
           offer->>'notes' AS notes
    FROM delivered
), judged AS (
    SELECT *,
           CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN customer IS NULL THEN 'not_null'
                WHEN customer IS DISTINCT FROM TRY_CAST(customer AS BIGINT)::VARCHAR
                  OR date_text <> coalesce(order_date::VARCHAR, 'unreadable')
                  OR (amount_text IS NOT NULL AND amount IS NULL) OR abs(amount) >= 100000000 THEN 'bad_value'
                WHEN greatest(length(status), length(payment_method), length(shipping_method)) > 50 THEN 'too_long'
                ELSE 'loaded'
           END AS outcome
    FROM offered
)
SELECT feed_id, outcome,
       (SELECT coalesce(max(order_id), 0) FROM shop_orders) + row_number() OVER (ORDER BY feed_id) AS order_id,
       customer::BIGINT AS customer_id, order_date, status, amount::DECIMAL(10, 2) AS total_amount,
       payment_method, shipping_method, notes
FROM judged
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT feed_id, outcome FROM judged WHERE outcome <> 'loaded'
