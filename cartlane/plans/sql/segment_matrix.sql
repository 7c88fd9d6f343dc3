-- Customers and cube lines for each (frequency, reorder) segment pair.
SELECT u.frequency_category, u.reorder_category, u.users, coalesce(c.line_count, 0) AS line_count
FROM (SELECT frequency_category, reorder_category, count(*) AS users FROM dim_user GROUP BY 1, 2) u
LEFT JOIN (SELECT frequency_category, reorder_category, count(*) AS line_count
           FROM cube_lines GROUP BY 1, 2) c
  ON u.frequency_category IS NOT DISTINCT FROM c.frequency_category
 AND u.reorder_category IS NOT DISTINCT FROM c.reorder_category
