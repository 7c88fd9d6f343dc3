-- Lines per (order, product name).
SELECT f.order_id, p.product_name, count(*) AS line_count
FROM fact_orders f JOIN dim_product p USING (product_id)
WHERE p.product_name IS NOT NULL GROUP BY 1, 2
