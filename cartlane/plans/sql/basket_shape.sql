-- Baskets and items of the mining input.
SELECT (SELECT count(*) FROM item_sets) AS baskets, (SELECT count(*) FROM popular) AS items
