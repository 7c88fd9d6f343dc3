-- Ten busiest (aisle, time slot) pairs overall, split by frequency segment.
SELECT aisle, time_slot_label, line_count,
       nullif(frequent, 0) AS frequent, nullif(regular, 0) AS regular, nullif(rare, 0) AS rare
FROM (
    SELECT aisle, time_slot_label, count(*) AS line_count,
           count(*) FILTER (WHERE frequency_category = 'frequent') AS frequent,
           count(*) FILTER (WHERE frequency_category = 'regular') AS regular,
           count(*) FILTER (WHERE frequency_category = 'rare') AS rare
    FROM cube_lines
    WHERE aisle IS NOT NULL AND time_slot_label IS NOT NULL
    GROUP BY 1, 2
)
ORDER BY line_count DESC, aisle, time_slot_label
LIMIT 10
