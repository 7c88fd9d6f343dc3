-- Share of cube lines that are reorders, per department member.
SELECT m.department, coalesce(c.line_count, 0) AS line_count,
       coalesce(c.reordered_lines, 0) AS reordered_lines,
       CASE WHEN coalesce(c.line_count, 0) > 0
            THEN CAST(c.reordered_lines AS DOUBLE) / c.line_count END AS reorder_rate
FROM (SELECT DISTINCT department FROM dim_product WHERE department IS NOT NULL) m
LEFT JOIN (SELECT department, count(*) AS line_count,
                  count(*) FILTER (WHERE reordered) AS reordered_lines
           FROM cube_lines GROUP BY 1) c USING (department)
