-- Distinct (hour, weekday) pairs over the raw orders.
SELECT DISTINCT order_hour_of_day, order_dow FROM shop_orders
ORDER BY order_hour_of_day NULLS FIRST, order_dow NULLS FIRST
