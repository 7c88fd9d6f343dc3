, texts AS (
    SELECT 'departments' AS table_name, 'department' AS column_name, department_id AS row_id, department AS t, 100 AS n FROM departments
    UNION ALL SELECT 'aisles', 'aisle', aisle_id, aisle, 100 FROM aisles
    UNION ALL SELECT 'products', 'product_name', product_id, product_name, 255 FROM products
    UNION ALL SELECT 'shop_orders', 'eval_set', order_id, eval_set, 10 FROM staged
)
SELECT * FROM (
    SELECT table_name, column_name, row_id,
           CAST(length(t) + length(regexp_replace(t, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS text_length,
           n AS declared_length
    FROM texts
) WHERE text_length > declared_length
