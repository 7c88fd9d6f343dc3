-- Staged orders with a non-NULL weekday outside 0-6.
SELECT * FROM staged WHERE order_dow IS NOT NULL AND order_dow NOT BETWEEN 0 AND 6
