WITH truth AS (
  SELECT DISTINCT t.order_id, o.user_id, t.product_id
  FROM train_lines t JOIN basket_orders o ON t.order_id = o.order_id WHERE t.product_id IS NOT NULL),
sizes AS (SELECT order_id, user_id, count(*) AS n_items FROM truth GROUP BY order_id, user_id),
pop AS (
  SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS popularity_rank
  FROM (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM prior_lines WHERE product_id IS NOT NULL) GROUP BY product_id),
pred AS (SELECT e.user_id, p.product_id, p.popularity_rank AS rnk FROM (SELECT DISTINCT user_id FROM truth) e CROSS JOIN pop p WHERE p.popularity_rank <= 10),
per_order AS (
  SELECT s.order_id, s.user_id, coalesce(h.hits, 0)::INTEGER AS hits,
         coalesce(h.hits, 0)::DOUBLE / 10.0 AS precision_at_10,
         coalesce(h.hits, 0)::DOUBLE / s.n_items AS recall_at_10,
         coalesce(h.dcg, 0.0) / list_reduce(list_transform(range(1, least(s.n_items, 10) + 1), lambda i: 1.0 / log2(i + 1.0)), lambda a, b: a + b) AS ndcg_at_10
  FROM sizes s LEFT JOIN (
    SELECT t.order_id, count(*) AS hits, sum(1.0 / log2(p.rnk + 1.0)) AS dcg
    FROM truth t JOIN pred p ON t.user_id = p.user_id AND t.product_id = p.product_id
    GROUP BY t.order_id) h ON s.order_id = h.order_id)
SELECT count(*) AS n_orders, coalesce(avg(precision_at_10), 0.0) AS precision_at_10,
       coalesce(avg(recall_at_10), 0.0) AS recall_at_10, coalesce(avg(ndcg_at_10), 0.0) AS ndcg_at_10 FROM per_order
