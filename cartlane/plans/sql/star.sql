-- The star schema from the six raw tables, as common table expressions.
-- Each query file below continues this WITH list.
WITH staged AS (
    SELECT DISTINCT * FROM shop_orders
),
dim_time AS (
    SELECT CAST(row_number() OVER (ORDER BY order_hour_of_day NULLS FIRST,
                                            order_dow NULLS FIRST) AS INTEGER) AS time_id,
           order_hour_of_day,
           order_dow,
           CASE WHEN order_hour_of_day BETWEEN 0 AND 5 THEN 'Night'
                WHEN order_hour_of_day BETWEEN 6 AND 11 THEN 'Morning'
                WHEN order_hour_of_day BETWEEN 12 AND 17 THEN 'Afternoon'
                ELSE 'Evening' END AS part_of_day_category,
           CASE order_dow WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday'
                WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday'
                WHEN 6 THEN 'Saturday' END AS day_of_week_name
    FROM (SELECT DISTINCT order_hour_of_day, order_dow FROM staged)
),
order_time_map AS (
    SELECT o.order_id, t.time_id
    FROM staged o
    JOIN dim_time t ON o.order_hour_of_day = t.order_hour_of_day AND o.order_dow = t.order_dow
),
all_lines AS (
    SELECT 'prior' AS source, order_id, product_id, add_to_cart_order,
           CAST(reordered AS BOOLEAN) AS reordered, reordered AS reordered_raw
    FROM order_products_prior
    UNION ALL
    SELECT 'train', order_id, product_id, add_to_cart_order,
           CAST(reordered AS BOOLEAN), reordered
    FROM order_products_train
),
classified AS (
    SELECT l.*, o.user_id, o.order_number, o.days_since_prior_order, m.time_id,
           CASE WHEN l.product_id IS NULL THEN 'null_product'
                WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN m.time_id IS NULL THEN 'no_time'
                WHEN row_number() OVER (PARTITION BY l.order_id, l.product_id
                                        ORDER BY l.add_to_cart_order NULLS LAST,
                                                 l.reordered NULLS LAST) > 1
                     THEN 'repeated_pair' END AS reason
    FROM all_lines l
    LEFT JOIN staged o ON l.order_id = o.order_id
    LEFT JOIN order_time_map m ON l.order_id = m.order_id
),
fact_orders AS (
    SELECT order_id, user_id, product_id, order_number, add_to_cart_order, reordered,
           days_since_prior_order, time_id
    FROM classified WHERE reason IS NULL
),
gap_sums AS (
    SELECT user_id, count(*) AS gap_orders, CAST(sum(days_since_prior_order) AS BIGINT) AS gap_sum,
           min(days_since_prior_order) AS min_days, max(days_since_prior_order) AS max_days
    FROM staged WHERE days_since_prior_order IS NOT NULL GROUP BY user_id
),
reorder_sums AS (
    SELECT user_id, count(*) AS n, count(*) FILTER (WHERE reordered) AS r
    FROM fact_orders GROUP BY user_id
),
dim_user AS (
    SELECT g.user_id,
           CAST(g.gap_orders AS BIGINT) AS total_orders,
           CAST(trunc(g.gap_sum / g.gap_orders) AS INTEGER) AS avg_days_between_orders,
           g.min_days, g.max_days,
           CASE WHEN g.gap_sum <= 4 * g.gap_orders THEN 'frequent'
                WHEN g.gap_sum BETWEEN 5 * g.gap_orders AND 10 * g.gap_orders THEN 'regular'
                ELSE 'rare' END AS frequency_category,
           CAST(CAST((r.r * 20000 + r.n) // (2 * r.n) AS DECIMAL(20, 0)) / 100 AS DECIMAL(5, 2))
               AS percent_reordered,
           CASE WHEN 5 * r.r >= 4 * r.n THEN 'loyal'
                WHEN 10 * r.r >= 4 * r.n AND 10000 * r.r <= 7999 * r.n THEN 'balanced'
                ELSE 'explorer' END AS reorder_category
    FROM gap_sums g JOIN reorder_sums r ON g.user_id = r.user_id
),
dim_product AS (
    SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
    FROM products p
    JOIN aisles a ON p.aisle_id = a.aisle_id
    JOIN departments d ON p.department_id = d.department_id
),
cube_lines AS (
    SELECT f.*, u.frequency_category, u.reorder_category,
           p.product_name, p.aisle, p.department,
           t.order_hour_of_day, t.order_dow, t.part_of_day_category, t.day_of_week_name,
           CASE WHEN t.day_of_week_name IS NOT NULL
                THEN t.day_of_week_name || ' ' || t.part_of_day_category END AS time_slot_label
    FROM fact_orders f
    JOIN dim_user u ON f.user_id = u.user_id
    JOIN dim_product p ON f.product_id = p.product_id
    JOIN dim_time t ON f.time_id = t.time_id
),
time_members AS (
    SELECT *, CASE WHEN day_of_week_name IS NOT NULL
                   THEN day_of_week_name || ' ' || part_of_day_category END AS time_slot_label
    FROM dim_time
)
