-- Lines, distinct orders and lines per order for each part of the day.
SELECT m.part_of_day_category, c.line_count, c.order_count,
       CAST(c.line_count AS DOUBLE) / c.order_count AS avg_lines_per_order
FROM (SELECT DISTINCT part_of_day_category FROM dim_time WHERE part_of_day_category IS NOT NULL) m
LEFT JOIN (SELECT part_of_day_category, count(*) AS line_count,
                  count(DISTINCT order_id) AS order_count
           FROM cube_lines GROUP BY 1) c USING (part_of_day_category)
