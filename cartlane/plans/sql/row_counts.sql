-- Rows of every raw table as stored and of every star table.
SELECT 'departments' AS table_name, count(*) AS row_count FROM departments
UNION ALL SELECT 'aisles', count(*) FROM aisles
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_products_prior', count(*) FROM order_products_prior
UNION ALL SELECT 'order_products_train', count(*) FROM order_products_train
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
