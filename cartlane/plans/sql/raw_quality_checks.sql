-- Rows found by each load-time check.
SELECT 'null_gaps' AS check_name, count(*) AS found FROM staged WHERE days_since_prior_order IS NULL
UNION ALL SELECT 'blank_product_names', count(*) FROM products
  WHERE product_name IS NULL OR rtrim(product_name, ' ') = ''
UNION ALL SELECT 'orphan_product_aisles', count(*) FROM products p
  WHERE aisle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM aisles a WHERE a.aisle_id = p.aisle_id)
UNION ALL SELECT 'orphan_product_departments', count(*) FROM products p
  WHERE department_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = p.department_id)
UNION ALL SELECT 'bad_hours', count(*) FROM staged
  WHERE order_hour_of_day IS NOT NULL AND order_hour_of_day NOT BETWEEN 0 AND 23
UNION ALL SELECT 'bad_weekdays', count(*) FROM staged
  WHERE order_dow IS NOT NULL AND order_dow NOT BETWEEN 0 AND 6
UNION ALL SELECT 'repeated_prior_pairs', count(*) FROM
  (SELECT order_id, product_id FROM order_products_prior GROUP BY 1, 2 HAVING count(*) > 1)
UNION ALL SELECT 'multi_time_orders', count(*) FROM
  (SELECT order_id FROM order_time_map GROUP BY 1 HAVING count(*) > 1)
