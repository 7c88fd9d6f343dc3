-- Fact lines of customer 14433.
SELECT * FROM fact_orders WHERE user_id = 14433
