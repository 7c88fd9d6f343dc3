-- The 10,000 orders with the smallest MD5 of '42:<order_id>'.
SELECT order_id FROM sample
