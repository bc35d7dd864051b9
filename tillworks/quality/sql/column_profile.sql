WITH figures AS (
    SELECT 'customers' AS table_name, count(*) AS row_count,
           [count(COLUMNS(*))::TEXT, count(DISTINCT COLUMNS(*))::TEXT,
            min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT] AS "\0"
    FROM shop_customers
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count,
           [count(COLUMNS(*))::TEXT, count(DISTINCT COLUMNS(*))::TEXT,
            min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT] AS "\0"
    FROM shop_products
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, count(*) AS row_count,
           [count(COLUMNS(*))::TEXT, count(DISTINCT COLUMNS(*))::TEXT,
            min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT] AS "\0"
    FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, count(*) AS row_count,
           [count(COLUMNS(*))::TEXT, count(DISTINCT COLUMNS(*))::TEXT,
            min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT] AS "\0"
    FROM shop_order_items
), per_column AS (
    SELECT *, column_name IN ('order_date', 'created_at', 'updated_at') AS is_time
    FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE figure)
)
SELECT table_name, column_name, row_count, row_count - figure[1]::BIGINT AS null_count,
       figure[2]::BIGINT AS distinct_count,
       if(is_time, left(figure[3], 19), figure[3]) AS min_value,
       if(is_time, left(figure[4], 19), figure[4]) AS max_value
FROM per_column
