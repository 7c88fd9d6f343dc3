-- The ten staged orders with the smallest order id.
SELECT * FROM staged ORDER BY order_id LIMIT 10
