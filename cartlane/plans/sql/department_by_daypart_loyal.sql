-- Departments by part of day for loyal customers; empty cells NULL.
SELECT m.department,
       CAST(nullif(count(*) FILTER (WHERE c.part_of_day_category = 'Night'), 0) AS BIGINT) AS "Night",
       CAST(nullif(count(*) FILTER (WHERE c.part_of_day_category = 'Morning'), 0) AS BIGINT) AS "Morning",
       CAST(nullif(count(*) FILTER (WHERE c.part_of_day_category = 'Afternoon'), 0) AS BIGINT) AS "Afternoon",
       CAST(nullif(count(*) FILTER (WHERE c.part_of_day_category = 'Evening'), 0) AS BIGINT) AS "Evening"
FROM (SELECT DISTINCT department FROM dim_product WHERE department IS NOT NULL) m
LEFT JOIN (SELECT * FROM cube_lines WHERE reorder_category = 'loyal') c USING (department)
GROUP BY m.department
