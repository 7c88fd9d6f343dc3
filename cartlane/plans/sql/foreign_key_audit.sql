-- Orphan and NULL references of every relationship.
SELECT 'fk_product_aisle' AS constraint_name, 'products' AS child_table, 'aisle_id' AS child_column,
       'aisles' AS parent_table, 'aisle_id' AS parent_column,
       count(*) FILTER (WHERE c.aisle_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM aisles p WHERE p.aisle_id = c.aisle_id)) AS orphan_rows,
       count(*) FILTER (WHERE c.aisle_id IS NULL) AS null_rows
FROM products c
UNION ALL
SELECT 'fk_product_department' AS constraint_name, 'products' AS child_table, 'department_id' AS child_column,
       'departments' AS parent_table, 'department_id' AS parent_column,
       count(*) FILTER (WHERE c.department_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.department_id = c.department_id)) AS orphan_rows,
       count(*) FILTER (WHERE c.department_id IS NULL) AS null_rows
FROM products c
UNION ALL
SELECT 'fk_line_order' AS constraint_name, 'order_products' AS child_table, 'order_id' AS child_column,
       'shop_orders' AS parent_table, 'order_id' AS parent_column,
       count(*) FILTER (WHERE c.order_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM staged p WHERE p.order_id = c.order_id)) AS orphan_rows,
       count(*) FILTER (WHERE c.order_id IS NULL) AS null_rows
FROM (SELECT order_id FROM order_products_prior UNION ALL SELECT order_id FROM order_products_train) c
UNION ALL
SELECT 'fk_fact_user' AS constraint_name, 'fact_orders' AS child_table, 'user_id' AS child_column,
       'dim_user' AS parent_table, 'user_id' AS parent_column,
       count(*) FILTER (WHERE c.user_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM dim_user p WHERE p.user_id = c.user_id)) AS orphan_rows,
       count(*) FILTER (WHERE c.user_id IS NULL) AS null_rows
FROM fact_orders c
UNION ALL
SELECT 'fk_fact_product' AS constraint_name, 'fact_orders' AS child_table, 'product_id' AS child_column,
       'dim_product' AS parent_table, 'product_id' AS parent_column,
       count(*) FILTER (WHERE c.product_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = c.product_id)) AS orphan_rows,
       count(*) FILTER (WHERE c.product_id IS NULL) AS null_rows
FROM fact_orders c
UNION ALL
SELECT 'fk_fact_time' AS constraint_name, 'fact_orders' AS child_table, 'time_id' AS child_column,
       'dim_time' AS parent_table, 'time_id' AS parent_column,
       count(*) FILTER (WHERE c.time_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM dim_time p WHERE p.time_id = c.time_id)) AS orphan_rows,
       count(*) FILTER (WHERE c.time_id IS NULL) AS null_rows
FROM fact_orders c
