, baskets AS (
    SELECT f.user_id, u.frequency_category, count(*) AS n,
           row_number() OVER (PARTITION BY f.user_id ORDER BY order_number, order_id) AS up,
           row_number() OVER (PARTITION BY f.user_id ORDER BY order_number DESC, order_id DESC) AS down
    FROM fact_orders f JOIN dim_user u ON f.user_id = u.user_id
    WHERE order_number IS NOT NULL GROUP BY f.user_id, u.frequency_category, order_number, order_id
)
SELECT frequency_category, count(DISTINCT user_id) AS customers, count(*) FILTER (WHERE up <= 5) AS order_count,
       CAST(sum(n) FILTER (WHERE up <= 5) AS BIGINT) AS first_lines,
       CAST(sum(n) FILTER (WHERE down <= 5) AS BIGINT) AS latest_lines,
       (sum(n) FILTER (WHERE down <= 5) - sum(n) FILTER (WHERE up <= 5)) / count(*) FILTER (WHERE up <= 5) AS size_change
FROM baskets GROUP BY frequency_category
