SELECT customer_id, customer_name || ', ' || address || ', ' || city || ', ' || state || ' ' || zip_code AS label
FROM shop_customers
