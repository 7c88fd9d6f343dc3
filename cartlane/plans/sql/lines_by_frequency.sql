-- Cube lines per frequency segment; every segment member kept.
SELECT m.frequency_category, c.line_count
FROM (SELECT DISTINCT frequency_category FROM dim_user WHERE frequency_category IS NOT NULL) m
LEFT JOIN (SELECT frequency_category, count(*) AS line_count FROM cube_lines GROUP BY 1) c
  USING (frequency_category)
