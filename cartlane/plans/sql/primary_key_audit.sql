-- NULL and repeated values of every declared primary key.
SELECT 'departments' AS table_name, 'department_id' AS key_columns,
       CAST(coalesce(sum(n) FILTER (WHERE is_null), 0) AS BIGINT) AS null_rows,
       count(*) FILTER (WHERE NOT is_null AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT is_null AND n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT department_id, bool_or(department_id IS NULL) AS is_null, count(*) AS n FROM departments GROUP BY department_id)
UNION ALL
SELECT 'aisles' AS table_name, 'aisle_id' AS key_columns,
       CAST(coalesce(sum(n) FILTER (WHERE is_null), 0) AS BIGINT) AS null_rows,
       count(*) FILTER (WHERE NOT is_null AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT is_null AND n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT aisle_id, bool_or(aisle_id IS NULL) AS is_null, count(*) AS n FROM aisles GROUP BY aisle_id)
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_columns,
       CAST(coalesce(sum(n) FILTER (WHERE is_null), 0) AS BIGINT) AS null_rows,
       count(*) FILTER (WHERE NOT is_null AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT is_null AND n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT product_id, bool_or(product_id IS NULL) AS is_null, count(*) AS n FROM products GROUP BY product_id)
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS key_columns,
       CAST(coalesce(sum(n) FILTER (WHERE is_null), 0) AS BIGINT) AS null_rows,
       count(*) FILTER (WHERE NOT is_null AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT is_null AND n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT order_id, bool_or(order_id IS NULL) AS is_null, count(*) AS n FROM shop_orders GROUP BY order_id)
UNION ALL
SELECT 'dim_time' AS table_name, 'time_id' AS key_columns,
       CAST(coalesce(sum(n) FILTER (WHERE is_null), 0) AS BIGINT) AS null_rows,
       count(*) FILTER (WHERE NOT is_null AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT is_null AND n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT time_id, bool_or(time_id IS NULL) AS is_null, count(*) AS n FROM dim_time GROUP BY time_id)
UNION ALL
SELECT 'dim_user' AS table_name, 'user_id' AS key_columns,
       CAST(coalesce(sum(n) FILTER (WHERE is_null), 0) AS BIGINT) AS null_rows,
       count(*) FILTER (WHERE NOT is_null AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT is_null AND n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT user_id, bool_or(user_id IS NULL) AS is_null, count(*) AS n FROM dim_user GROUP BY user_id)
UNION ALL
SELECT 'dim_product' AS table_name, 'product_id' AS key_columns,
       CAST(coalesce(sum(n) FILTER (WHERE is_null), 0) AS BIGINT) AS null_rows,
       count(*) FILTER (WHERE NOT is_null AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT is_null AND n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT product_id, bool_or(product_id IS NULL) AS is_null, count(*) AS n FROM dim_product GROUP BY product_id)
UNION ALL
SELECT 'fact_orders' AS table_name, 'order_id, product_id' AS key_columns,
       CAST(coalesce(sum(n) FILTER (WHERE is_null), 0) AS BIGINT) AS null_rows,
       count(*) FILTER (WHERE NOT is_null AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT is_null AND n > 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT order_id, product_id, bool_or(order_id IS NULL OR product_id IS NULL) AS is_null, count(*) AS n FROM fact_orders GROUP BY order_id, product_id)
