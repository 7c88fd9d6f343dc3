-- Rows of each star table.
SELECT 'fact_orders' AS table_name, count(*) AS row_count FROM fact_orders
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
