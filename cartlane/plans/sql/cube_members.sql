-- Every member of every cube attribute.
SELECT DISTINCT 'frequency_category' AS attribute, frequency_category AS member FROM dim_user WHERE frequency_category IS NOT NULL
UNION ALL SELECT DISTINCT 'reorder_category', reorder_category FROM dim_user WHERE reorder_category IS NOT NULL
UNION ALL SELECT DISTINCT 'part_of_day_category', part_of_day_category FROM time_members WHERE part_of_day_category IS NOT NULL
UNION ALL SELECT DISTINCT 'time_slot_label', time_slot_label FROM time_members WHERE time_slot_label IS NOT NULL
UNION ALL SELECT DISTINCT 'department', department FROM dim_product WHERE department IS NOT NULL
UNION ALL SELECT DISTINCT 'aisle', aisle FROM dim_product WHERE aisle IS NOT NULL
