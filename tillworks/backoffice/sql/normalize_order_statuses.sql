SELECT * EXCLUDE (tidy) REPLACE (tidy AS status, if(status <> tidy, TIMESTAMP '2025-06-18', updated_at) AS updated_at)
FROM (
    SELECT *, translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tidy
    FROM shop_orders
)
