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
md AS (SELECT DISTINCT product_id, stock FROM grocery_products WHERE price IS NOT NULL AND stock IS NOT NULL)
SELECT s.group_name, count(DISTINCT s.user_id) AS n_users, count(*) AS n_items, count(DISTINCT s.product_id) AS n_distinct_products,
       count(DISTINCT s.product_id)::DOUBLE / (SELECT count(*) FROM pv) AS catalog_share,
       avg(s.margin) AS mean_margin,
       avg(CASE WHEN m.stock > 100 THEN 1.0 ELSE 0.0 END) AS marked_down_share
FROM served s LEFT JOIN md m ON s.product_id = m.product_id GROUP BY s.group_name
