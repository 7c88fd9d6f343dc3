-- Known gaps of staged orders.
SELECT user_id, days_since_prior_order FROM staged WHERE days_since_prior_order IS NOT NULL
