-- Product names with more than 50 sampled lines.
SELECT item, line_count FROM popular
