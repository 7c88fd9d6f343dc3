-- Staged orders with a non-NULL hour outside 0-23.
SELECT * FROM staged WHERE order_hour_of_day IS NOT NULL AND order_hour_of_day NOT BETWEEN 0 AND 23
