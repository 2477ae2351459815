WITH truth AS (
  SELECT DISTINCT t.order_id, o.user_id, t.product_id
  FROM train_lines t JOIN basket_orders o ON t.order_id = o.order_id WHERE t.product_id IS NOT NULL),
sizes AS (SELECT order_id, user_id, count(*) AS n_items FROM truth GROUP BY order_id, user_id)
SELECT order_id, user_id, list_sort(list(product_id)) AS products, count(*)::INTEGER AS n_items
FROM truth GROUP BY order_id, user_id
