-- Known-gap count, exact mean, minimum and maximum per customer.
SELECT user_id, gap_orders, CAST(gap_sum AS DOUBLE) / gap_orders AS avg_gap, min_days, max_days
FROM gap_sums
