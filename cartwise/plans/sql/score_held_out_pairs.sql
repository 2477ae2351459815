WITH truth AS (
  SELECT DISTINCT t.order_id, o.user_id, t.product_id
  FROM train_lines t JOIN basket_orders o ON t.order_id = o.order_id WHERE t.product_id IS NOT NULL),
sizes AS (SELECT order_id, user_id, count(*) AS n_items FROM truth GROUP BY order_id, user_id),
uv AS (SELECT user_id, embedding::DOUBLE[] AS e FROM user_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL)) AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
pv AS (SELECT product_id, embedding::DOUBLE[] AS e FROM product_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL)) AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
pairs AS (SELECT DISTINCT user_id, product_id FROM truth)
SELECT p.user_id, p.product_id, list_dot_product(u.e, v.e) AS logit
FROM pairs p LEFT JOIN uv u ON p.user_id = u.user_id LEFT JOIN pv v ON p.product_id = v.product_id
