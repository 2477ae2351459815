WITH p AS (SELECT product_id, aisle_id, department_id FROM grocery_products),
a AS (SELECT aisle_id, aisle FROM aisles),
d AS (SELECT department_id, department FROM departments)
SELECT 'duplicate_key' AS "check", 'products' AS table_name, product_id::VARCHAR AS key_value, count(*) AS n_rows FROM p WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'duplicate_key', 'aisles', aisle_id::VARCHAR, count(*) FROM a WHERE aisle_id IS NOT NULL GROUP BY aisle_id HAVING count(*) > 1
UNION ALL SELECT 'duplicate_key', 'departments', department_id::VARCHAR, count(*) FROM d WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1
UNION ALL SELECT 'missing_aisle', 'products', product_id::VARCHAR, count(*) FROM p WHERE aisle_id IS NOT NULL AND aisle_id NOT IN (SELECT aisle_id FROM a WHERE aisle_id IS NOT NULL) GROUP BY product_id
UNION ALL SELECT 'missing_department', 'products', product_id::VARCHAR, count(*) FROM p WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM d WHERE department_id IS NOT NULL) GROUP BY product_id
UNION ALL SELECT 'not_null', 'products', product_id::VARCHAR, count(*) FROM p WHERE product_id IS NULL GROUP BY product_id
UNION ALL SELECT 'not_null', 'aisles', aisle_id::VARCHAR, count(*) FROM a WHERE aisle_id IS NULL OR aisle IS NULL GROUP BY aisle_id
UNION ALL SELECT 'not_null', 'departments', department_id::VARCHAR, count(*) FROM d WHERE department_id IS NULL OR department IS NULL GROUP BY department_id
