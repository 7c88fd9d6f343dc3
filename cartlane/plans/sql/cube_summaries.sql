-- Line and distinct order counts for every subset of four attributes.
SELECT concat_ws(',',
           CASE WHEN grouping(frequency_category) = 0 THEN 'frequency_category' END,
           CASE WHEN grouping(reorder_category) = 0 THEN 'reorder_category' END,
           CASE WHEN grouping(part_of_day_category) = 0 THEN 'part_of_day_category' END,
           CASE WHEN grouping(department) = 0 THEN 'department' END) AS grouped,
       frequency_category, reorder_category, part_of_day_category, department,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM cube_lines
GROUP BY CUBE (frequency_category, reorder_category, part_of_day_category, department)
