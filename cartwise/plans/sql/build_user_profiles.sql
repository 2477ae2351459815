WITH lines AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM prior_lines),
prod AS (SELECT DISTINCT product_id, margin FROM grocery_products)
SELECT o.user_id, avg(p.margin) AS avg_margin_preference, count(p.margin) AS total_purchases,
  TIMESTAMPTZ '2026-03-16 00:00:00+00' AS last_active
FROM lines l JOIN basket_orders o ON l.order_id = o.order_id LEFT JOIN prod p ON l.product_id = p.product_id
GROUP BY o.user_id
