WITH idx AS (SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS product_idx FROM (SELECT DISTINCT product_id FROM grocery_products WHERE product_id IS NOT NULL)),
pairs AS (
  SELECT DISTINCT l.order_id, l.product_id, o.user_id
  FROM (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM prior_lines WHERE product_id IS NOT NULL) l
  JOIN basket_orders o ON l.order_id = o.order_id)
SELECT p.order_id, p.product_id, p.user_id, coalesce(i.product_idx, 0) AS product_idx FROM pairs p LEFT JOIN idx i ON p.product_id = i.product_id
