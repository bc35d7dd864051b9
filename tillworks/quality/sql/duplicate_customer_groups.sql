WITH RECURSIVE contacts AS (
    SELECT customer_id,
           'email ' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM shop_customers
    WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT customer_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM shop_customers
    WHERE regexp_matches(phone, '[1-9]')
), reaches (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION
    SELECT reaches.customer_id, theirs.customer_id
    FROM reaches JOIN contacts mine ON mine.customer_id = reaches.other_id JOIN contacts theirs USING (contact)
), members AS (
    SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size FROM reaches GROUP BY ALL
), totals AS (
    SELECT group_id, count(order_id) AS group_orders FROM members LEFT JOIN shop_orders USING (customer_id) GROUP BY ALL
)
SELECT customer_id, group_id, group_size, group_orders FROM members JOIN totals USING (group_id)
