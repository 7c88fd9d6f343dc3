-- (order, product) pairs with more than one prior line.
SELECT order_id, product_id, count(*) AS line_count FROM order_products_prior
GROUP BY order_id, product_id HAVING count(*) > 1
