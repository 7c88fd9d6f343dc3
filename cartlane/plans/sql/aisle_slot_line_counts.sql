-- Every non-empty (aisle, time slot) pair with its global rank.
SELECT aisle, time_slot_label, line_count,
       row_number() OVER (ORDER BY line_count DESC, aisle, time_slot_label) AS position
FROM (SELECT aisle, time_slot_label, count(*) AS line_count FROM cube_lines
      WHERE aisle IS NOT NULL AND time_slot_label IS NOT NULL GROUP BY 1, 2)
