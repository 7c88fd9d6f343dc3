-- Each staged order with a known hour and weekday, and its time row.
SELECT order_id, time_id FROM order_time_map
