-- Time slots by frequency segment; every slot member kept, empty cells NULL.
SELECT m.time_slot_label,
       CAST(nullif(count(*) FILTER (WHERE c.frequency_category = 'frequent'), 0) AS BIGINT) AS frequent,
       CAST(nullif(count(*) FILTER (WHERE c.frequency_category = 'regular'), 0) AS BIGINT) AS regular,
       CAST(nullif(count(*) FILTER (WHERE c.frequency_category = 'rare'), 0) AS BIGINT) AS rare
FROM (SELECT DISTINCT time_slot_label FROM time_members WHERE time_slot_label IS NOT NULL) m
LEFT JOIN cube_lines c USING (time_slot_label)
GROUP BY m.time_slot_label
