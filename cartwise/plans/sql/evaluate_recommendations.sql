WITH uv AS (SELECT user_id, embedding::DOUBLE[] AS e FROM user_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL)) AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
pv AS (SELECT product_id, embedding::DOUBLE[] AS e FROM product_vectors
       WHERE embedding IS NOT NULL AND len(embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL)) AND list_bool_or(list_transform(embedding, lambda x: x <> 0)) AND product_id IN (SELECT product_id FROM grocery_products)),
knn AS (
  SELECT u.user_id, p.product_id, 1.0 - list_cosine_similarity(u.e, p.e) AS distance,
         row_number() OVER (PARTITION BY u.user_id ORDER BY 1.0 - list_cosine_similarity(u.e, p.e), p.product_id) AS retrieval_rank
  FROM uv u CROSS JOIN pv p QUALIFY retrieval_rank <= 100),
catalog AS (SELECT DISTINCT product_id, product_name, price, margin, stock FROM grocery_products),
blended AS (
  SELECT k.user_id, CASE WHEN k.user_id % 2 = 0 THEN 'control' ELSE 'margin_boost' END AS group_name, k.retrieval_rank, k.product_id,
         c.product_name, c.price, c.margin, c.stock, 0.0 AS relevance,
         printf('%.4f',
           (CASE WHEN k.user_id % 2 = 0 THEN 0.92 ELSE 0.86 END)::DOUBLE * 0.0
           + (CASE WHEN k.user_id % 2 = 0 THEN 0.05 ELSE 0.10 END)::DOUBLE * CASE WHEN c.margin IS NULL THEN 0.0 ELSE least(c.margin / 15.0, 1.0) END
           + (CASE WHEN k.user_id % 2 = 0 THEN 0.03 ELSE 0.04 END)::DOUBLE * CASE WHEN c.stock IS NULL THEN 0.0 ELSE least(c.stock::DOUBLE / 200.0, 1.0) END)::DOUBLE AS score
  FROM knn k LEFT JOIN catalog c ON k.product_id = c.product_id),
served AS (
  SELECT user_id, group_name, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, retrieval_rank)::INTEGER AS rank,
         product_id, product_name, score, relevance, price, margin, stock
  FROM blended QUALIFY rank <= 10),
truth AS (
  SELECT DISTINCT t.order_id, o.user_id, t.product_id
  FROM train_lines t JOIN basket_orders o ON t.order_id = o.order_id WHERE t.product_id IS NOT NULL),
sizes AS (SELECT order_id, user_id, count(*) AS n_items FROM truth GROUP BY order_id, user_id),
pred AS (SELECT user_id, product_id, rank AS rnk FROM served),
per_order AS (
  SELECT s.order_id, s.user_id, coalesce(h.hits, 0)::INTEGER AS hits,
         coalesce(h.hits, 0)::DOUBLE / 10.0 AS precision_at_10,
         coalesce(h.hits, 0)::DOUBLE / s.n_items AS recall_at_10,
         coalesce(h.dcg, 0.0) / list_reduce(list_transform(range(1, least(s.n_items, 10) + 1), lambda i: 1.0 / log2(i + 1.0)), lambda a, b: a + b) AS ndcg_at_10
  FROM sizes s LEFT JOIN (
    SELECT t.order_id, count(*) AS hits, sum(1.0 / log2(p.rnk + 1.0)) AS dcg
    FROM truth t JOIN pred p ON t.user_id = p.user_id AND t.product_id = p.product_id
    GROUP BY t.order_id) h ON s.order_id = h.order_id)
SELECT CASE WHEN user_id % 2 = 0 THEN 'control' ELSE 'margin_boost' END AS group_name, count(*) AS n_orders,
       coalesce(avg(precision_at_10), 0.0) AS precision_at_10, coalesce(avg(recall_at_10), 0.0) AS recall_at_10,
       coalesce(avg(ndcg_at_10), 0.0) AS ndcg_at_10
FROM per_order WHERE user_id IN (SELECT user_id FROM served) GROUP BY 1
