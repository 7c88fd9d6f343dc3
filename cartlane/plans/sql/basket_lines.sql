-- Order id and product name of every fact line with a catalogue row.
SELECT f.order_id, p.product_name FROM fact_orders f JOIN dim_product p USING (product_id)
