-- Reorder share of cube lines by position in the basket.
SELECT add_to_cart_order, count(*) AS line_count,
       count(*) FILTER (WHERE reordered) AS reordered_lines,
       CAST(count(*) FILTER (WHERE reordered) AS DOUBLE) / count(*) AS reorder_rate
FROM cube_lines GROUP BY 1
