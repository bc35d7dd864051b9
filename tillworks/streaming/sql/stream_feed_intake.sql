WITH judged AS (
    SELECT DISTINCT *, TRY_CAST(payload AS JSON) AS offer,
           CASE target_table WHEN 'orders' THEN offer->>['customer_id']
                             WHEN 'order_items' THEN offer->>['order_id', 'product_id', 'quantity', 'unit_price']
                             WHEN 'products' THEN offer->>['product_name', 'price']
           END AS required,
           CASE WHEN coalesce(target_table, '') NOT IN ('orders', 'order_items', 'products') THEN 'unknown_target'
                WHEN json_type(offer) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN list_count(required) < len(required) THEN 'not_null'
           END AS reason
    FROM insert_feed
)
SELECT feed_id, if(reason IS NULL, target_table, 'quarantine') AS destination, reason, received_at, payload FROM judged
