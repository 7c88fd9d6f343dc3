-- Products whose name is NULL, empty or only spaces.
SELECT product_id, product_name FROM products
WHERE product_name IS NULL OR rtrim(product_name, ' ') = ''
