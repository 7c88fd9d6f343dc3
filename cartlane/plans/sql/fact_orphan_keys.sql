-- Fact keys with no dimension row, once per fact row.
SELECT 'user' AS dimension, CAST(user_id AS BIGINT) AS key_value FROM fact_orders f
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_user u WHERE u.user_id = f.user_id)
UNION ALL
SELECT 'product', CAST(product_id AS BIGINT) FROM fact_orders f
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id)
UNION ALL
SELECT 'time', CAST(time_id AS BIGINT) FROM fact_orders f
WHERE time_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.time_id = f.time_id)
