-- Fact lines and reordered lines per customer.
SELECT user_id, n AS total_products, r AS reordered_products FROM reorder_sums
