-- The 1,000 customers with the longest truncated mean gap.
SELECT * FROM dim_user ORDER BY avg_days_between_orders DESC, user_id LIMIT 1000
