-- Line counts down department, aisle and product name, with subtotals.
SELECT CAST(3 - grouping(department) - grouping(aisle) - grouping(product_name) AS INTEGER) AS level,
       department, aisle, product_name, count(*) AS line_count
FROM cube_lines
GROUP BY ROLLUP (department, aisle, product_name)
