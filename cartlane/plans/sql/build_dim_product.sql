-- The flattened product dimension.
SELECT * FROM dim_product
