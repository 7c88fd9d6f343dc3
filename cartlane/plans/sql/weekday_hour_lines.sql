-- Cube lines and distinct orders per (weekday, hour).
SELECT order_dow, order_hour_of_day, count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM cube_lines GROUP BY 1, 2
