-- Prior and train lines stacked, every row kept.
SELECT order_id, product_id, add_to_cart_order, reordered FROM all_lines
