-- One sorted set of popular names per sampled basket.
SELECT order_id, items FROM item_sets
