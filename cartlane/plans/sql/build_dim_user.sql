-- The customer dimension.
SELECT * FROM dim_user
