SELECT customer_id,
       CASE WHEN trim(zip_code, ' ') SIMILAR TO '[0-9]{3,5}([- ][0-9]{4})?'
            THEN printf('%05d', split_part(replace(trim(zip_code, ' '), ' ', '-'), '-', 1)::INTEGER)
       END AS zip_code
FROM shop_customers
