, basket AS (
    SELECT f.order_id, p.product_name FROM fact_orders f JOIN dim_product p USING (product_id)
),
sample AS (
    SELECT order_id FROM (SELECT DISTINCT order_id FROM basket)
    ORDER BY md5('42:' || CAST(order_id AS VARCHAR)), order_id
    LIMIT 10000
),
sampled AS (
    SELECT b.* FROM basket b WHERE b.order_id IN (SELECT order_id FROM sample)
),
popular AS (
    SELECT product_name AS item, count(*) AS line_count FROM sampled
    WHERE product_name IS NOT NULL GROUP BY 1 HAVING count(*) > 50
),
item_sets AS (
    SELECT order_id, list_sort(list(DISTINCT product_name)) AS items FROM sampled
    WHERE product_name IN (SELECT item FROM popular) GROUP BY order_id
)
