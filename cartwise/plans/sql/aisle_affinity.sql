WITH lines AS (
  SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM prior_lines WHERE product_id IS NOT NULL),
prod AS (SELECT DISTINCT product_id, aisle_id, department_id, margin FROM grocery_products),
clean AS (
  SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.order_number,
         p.aisle_id, p.department_id, p.margin
  FROM lines l JOIN basket_orders o ON l.order_id = o.order_id
  LEFT JOIN prod p ON l.product_id = p.product_id
  WHERE p.aisle_id IS NOT NULL AND p.department_id IS NOT NULL),
pairs AS (SELECT user_id, product_id, count(*) AS pair_count, max(order_number) AS last_order FROM clean GROUP BY user_id, product_id),
ustats AS (SELECT user_id, sum(pair_count)::BIGINT AS user_total, max(last_order) AS user_max_order FROM pairs GROUP BY user_id),
reorder AS (SELECT product_id, avg(reordered::DOUBLE) AS reorder_ratio FROM clean GROUP BY product_id),
dept AS (SELECT user_id, department_id, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY user_id) AS affinity FROM clean GROUP BY user_id, department_id),
aisle AS (SELECT user_id, aisle_id, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY user_id) AS affinity FROM clean GROUP BY user_id, aisle_id)
SELECT * FROM aisle
