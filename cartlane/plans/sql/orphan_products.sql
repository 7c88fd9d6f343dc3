-- Product rows whose aisle or department does not exist.
SELECT 'aisle' AS parent, product_id, product_name, aisle_id, department_id FROM products p
WHERE aisle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM aisles a WHERE a.aisle_id = p.aisle_id)
UNION ALL
SELECT 'department', product_id, product_name, aisle_id, department_id FROM products p
WHERE department_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = p.department_id)
