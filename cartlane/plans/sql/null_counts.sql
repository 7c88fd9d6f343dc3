-- NULLs in every column of every raw table.
SELECT 'departments' AS table_name, 'department_id' AS column_name, count(*) FILTER (WHERE department_id IS NULL) AS null_count FROM departments
UNION ALL SELECT 'departments' AS table_name, 'department' AS column_name, count(*) FILTER (WHERE department IS NULL) AS null_count FROM departments
UNION ALL SELECT 'aisles' AS table_name, 'aisle_id' AS column_name, count(*) FILTER (WHERE aisle_id IS NULL) AS null_count FROM aisles
UNION ALL SELECT 'aisles' AS table_name, 'aisle' AS column_name, count(*) FILTER (WHERE aisle IS NULL) AS null_count FROM aisles
UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM products
UNION ALL SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS null_count FROM products
UNION ALL SELECT 'products' AS table_name, 'aisle_id' AS column_name, count(*) FILTER (WHERE aisle_id IS NULL) AS null_count FROM products
UNION ALL SELECT 'products' AS table_name, 'department_id' AS column_name, count(*) FILTER (WHERE department_id IS NULL) AS null_count FROM products
UNION ALL SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'eval_set' AS column_name, count(*) FILTER (WHERE eval_set IS NULL) AS null_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_number' AS column_name, count(*) FILTER (WHERE order_number IS NULL) AS null_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_dow' AS column_name, count(*) FILTER (WHERE order_dow IS NULL) AS null_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_hour_of_day' AS column_name, count(*) FILTER (WHERE order_hour_of_day IS NULL) AS null_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'days_since_prior_order' AS column_name, count(*) FILTER (WHERE days_since_prior_order IS NULL) AS null_count FROM shop_orders
UNION ALL SELECT 'order_products_prior' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM order_products_prior
UNION ALL SELECT 'order_products_prior' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM order_products_prior
UNION ALL SELECT 'order_products_prior' AS table_name, 'add_to_cart_order' AS column_name, count(*) FILTER (WHERE add_to_cart_order IS NULL) AS null_count FROM order_products_prior
UNION ALL SELECT 'order_products_prior' AS table_name, 'reordered' AS column_name, count(*) FILTER (WHERE reordered IS NULL) AS null_count FROM order_products_prior
UNION ALL SELECT 'order_products_train' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM order_products_train
UNION ALL SELECT 'order_products_train' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM order_products_train
UNION ALL SELECT 'order_products_train' AS table_name, 'add_to_cart_order' AS column_name, count(*) FILTER (WHERE add_to_cart_order IS NULL) AS null_count FROM order_products_train
UNION ALL SELECT 'order_products_train' AS table_name, 'reordered' AS column_name, count(*) FILTER (WHERE reordered IS NULL) AS null_count FROM order_products_train
