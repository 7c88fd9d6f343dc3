-- Cube lines per (department, part of day).
SELECT department, part_of_day_category, count(*) AS line_count
FROM cube_lines GROUP BY 1, 2
