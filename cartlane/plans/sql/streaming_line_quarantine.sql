-- Rejected raw lines with the first reason that applies.
SELECT source, order_id, product_id, add_to_cart_order, reordered_raw AS reordered, reason
FROM classified WHERE reason IS NOT NULL
