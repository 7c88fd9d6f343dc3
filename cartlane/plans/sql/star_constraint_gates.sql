-- Violations per star constraint.
SELECT 'pk_dim_time' AS constraint_name,
       CAST(coalesce(sum(n) FILTER (WHERE is_null), 0) + coalesce(sum(n - 1) FILTER (WHERE NOT is_null AND n > 1), 0) AS BIGINT) AS violations
FROM (SELECT time_id, bool_or(time_id IS NULL) AS is_null, count(*) AS n FROM dim_time GROUP BY time_id)
UNION ALL
SELECT 'pk_dim_user' AS constraint_name,
       CAST(coalesce(sum(n) FILTER (WHERE is_null), 0) + coalesce(sum(n - 1) FILTER (WHERE NOT is_null AND n > 1), 0) AS BIGINT) AS violations
FROM (SELECT user_id, bool_or(user_id IS NULL) AS is_null, count(*) AS n FROM dim_user GROUP BY user_id)
UNION ALL
SELECT 'pk_dim_product' AS constraint_name,
       CAST(coalesce(sum(n) FILTER (WHERE is_null), 0) + coalesce(sum(n - 1) FILTER (WHERE NOT is_null AND n > 1), 0) AS BIGINT) AS violations
FROM (SELECT product_id, bool_or(product_id IS NULL) AS is_null, count(*) AS n FROM dim_product GROUP BY product_id)
UNION ALL
SELECT 'pk_fact_orders' AS constraint_name,
       CAST(coalesce(sum(n) FILTER (WHERE is_null), 0) + coalesce(sum(n - 1) FILTER (WHERE NOT is_null AND n > 1), 0) AS BIGINT) AS violations
FROM (SELECT order_id, product_id, bool_or(order_id IS NULL OR product_id IS NULL) AS is_null, count(*) AS n FROM fact_orders GROUP BY order_id, product_id)
UNION ALL
SELECT 'fk_fact_user', count(*) FILTER (WHERE c.user_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM dim_user p WHERE p.user_id = c.user_id))
FROM fact_orders c
UNION ALL
SELECT 'fk_fact_product', count(*) FILTER (WHERE c.product_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = c.product_id))
FROM fact_orders c
UNION ALL
SELECT 'fk_fact_time', count(*) FILTER (WHERE c.time_id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM dim_time p WHERE p.time_id = c.time_id))
FROM fact_orders c
