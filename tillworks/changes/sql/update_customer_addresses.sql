SELECT * REPLACE (address || ' - Extra data for size. Extra data for size. Extra data for size. ' AS address)
FROM shop_customers
