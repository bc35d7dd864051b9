SELECT product_id, price, round_even(price::DOUBLE, 0)::INT AS cash_price FROM shop_products
