-- Lift of every pair of aisles that a basket of a part of day holds together.
, basket AS (
    SELECT DISTINCT t.part_of_day_category, f.order_id, p.aisle
    FROM fact_orders f JOIN dim_product p ON f.product_id = p.product_id
                       JOIN dim_time t ON f.time_id = t.time_id
    WHERE p.aisle IS NOT NULL
),
held AS (
    SELECT part_of_day_category, aisle, count(*) AS n FROM basket GROUP BY 1, 2
),
total AS (
    SELECT part_of_day_category, count(DISTINCT order_id) AS n FROM basket GROUP BY 1
),
pair AS (
    SELECT a.part_of_day_category, a.aisle AS aisle_a, b.aisle AS aisle_b, count(*) AS shared_orders
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.aisle < b.aisle
    GROUP BY 1, 2, 3
)
SELECT p.part_of_day_category, p.aisle_a, p.aisle_b, p.shared_orders,
       CAST(p.shared_orders * t.n AS DOUBLE) / (a.n * b.n) AS lift
FROM pair p
JOIN total t ON t.part_of_day_category = p.part_of_day_category
JOIN held a ON a.part_of_day_category = p.part_of_day_category AND a.aisle = p.aisle_a
JOIN held b ON b.part_of_day_category = p.part_of_day_category AND b.aisle = p.aisle_b
