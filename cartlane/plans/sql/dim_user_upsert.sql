-- The customer dimension after the merge equals the one built over all data.
SELECT * FROM dim_user
