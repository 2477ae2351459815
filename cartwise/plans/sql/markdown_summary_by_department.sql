WITH m AS (
  SELECT product_id, department_id, price AS base_price, stock AS inventory_level,
    printf('%.2f', price * (1.0 - CASE WHEN stock > 100 THEN 0.05 ELSE 0.0 END))::DOUBLE AS recommended_price, stock > 100 AS marked
  FROM (SELECT DISTINCT product_id, department_id, price, stock FROM grocery_products) WHERE price IS NOT NULL AND stock IS NOT NULL)
SELECT m.department_id, d.department, count(*) AS n_products, count(*) FILTER (WHERE marked) AS n_marked_down,
  coalesce(sum((base_price - recommended_price) * inventory_level) FILTER (WHERE marked), 0.0) AS markdown_value
FROM m LEFT JOIN (SELECT DISTINCT department_id, department FROM departments) d ON m.department_id = d.department_id
GROUP BY m.department_id, d.department
