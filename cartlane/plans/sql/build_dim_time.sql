-- The time dimension.
SELECT time_id, order_hour_of_day, order_dow, part_of_day_category, day_of_week_name FROM dim_time
