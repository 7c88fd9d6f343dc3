-- Rows staged per raw table; orders with identical repeats once.
SELECT 'departments' AS table_name, count(*) AS row_count FROM departments
UNION ALL SELECT 'aisles', count(*) FROM aisles
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*) FROM staged
UNION ALL SELECT 'order_products_prior', count(*) FROM order_products_prior
UNION ALL SELECT 'order_products_train', count(*) FROM order_products_train
