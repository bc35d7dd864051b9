WITH summed AS (
    SELECT order_id, total_amount AS stored,
           round(coalesce(sum(unit_price::DECIMAL(30, 2) * quantity * (100 - discount) * 0.01), 0), 2) AS derived
    FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
    GROUP BY ALL
)
SELECT order_id,
       if(abs(derived) >= 100000000, stored, derived)::DECIMAL(10, 2) AS total_amount,
       abs(derived) >= 100000000 AS overflowed
FROM summed
