-- Orders with more than one order-time map row.
SELECT order_id, count(*) AS time_rows FROM order_time_map GROUP BY order_id HAVING count(*) > 1
