WITH lines AS (
  SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM prior_lines WHERE product_id IS NOT NULL),
prod AS (SELECT DISTINCT product_id, aisle_id, department_id, margin FROM grocery_products),
clean AS (
  SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.order_number,
         p.aisle_id, p.department_id, p.margin
  FROM lines l JOIN basket_orders o ON l.order_id = o.order_id
  LEFT JOIN prod p ON l.product_id = p.product_id
  WHERE p.aisle_id IS NOT NULL AND p.department_id IS NOT NULL)
SELECT * FROM clean
