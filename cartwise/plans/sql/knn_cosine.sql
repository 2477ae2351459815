WITH uv AS (SELECT user_id, embedding::DOUBLE[] AS e FROM user_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL)) AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
pv AS (SELECT product_id, embedding::DOUBLE[] AS e FROM product_vectors
       WHERE embedding IS NOT NULL AND len(embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL)) AND list_bool_or(list_transform(embedding, lambda x: x <> 0)) AND product_id IN (SELECT product_id FROM grocery_products)),
knn AS (
  SELECT u.user_id, p.product_id, 1.0 - list_cosine_similarity(u.e, p.e) AS distance,
         row_number() OVER (PARTITION BY u.user_id ORDER BY 1.0 - list_cosine_similarity(u.e, p.e), p.product_id) AS retrieval_rank
  FROM uv u CROSS JOIN pv p QUALIFY retrieval_rank <= 100)
SELECT user_id, retrieval_rank::INTEGER AS retrieval_rank, product_id, distance FROM knn
