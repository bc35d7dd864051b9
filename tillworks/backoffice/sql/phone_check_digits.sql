SELECT customer_id, right(regexp_replace(phone, '[^0-9]', '', 'g'), 4) AS last_digits FROM shop_customers
