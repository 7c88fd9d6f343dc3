-- Lines and distinct orders per product name.
SELECT p.product_name, count(*) AS line_count, count(DISTINCT f.order_id) AS order_count
FROM fact_orders f JOIN dim_product p USING (product_id)
WHERE p.product_name IS NOT NULL GROUP BY 1
