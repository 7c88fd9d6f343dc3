-- Lines, distinct orders and lines per order for each reorder segment.
SELECT m.reorder_category, c.line_count, c.order_count,
       CAST(c.line_count AS DOUBLE) / c.order_count AS avg_lines_per_order
FROM (SELECT DISTINCT reorder_category FROM dim_user WHERE reorder_category IS NOT NULL) m
LEFT JOIN (SELECT reorder_category, count(*) AS line_count,
                  count(DISTINCT order_id) AS order_count
           FROM cube_lines GROUP BY 1) c USING (reorder_category)
