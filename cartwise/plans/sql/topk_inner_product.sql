WITH uv AS (SELECT user_id, embedding::DOUBLE[] AS e FROM user_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL)) AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
pv AS (SELECT product_id, embedding::DOUBLE[] AS e FROM product_vectors
       WHERE embedding IS NOT NULL AND len(embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL)) AND list_bool_or(list_transform(embedding, lambda x: x <> 0)) AND product_id IN (SELECT product_id FROM grocery_products))
SELECT u.user_id, row_number() OVER (PARTITION BY u.user_id ORDER BY list_dot_product(u.e, p.e) DESC, p.product_id)::INTEGER AS retrieval_rank,
       p.product_id, list_dot_product(u.e, p.e) AS score
FROM uv u CROSS JOIN pv p QUALIFY retrieval_rank <= 200
