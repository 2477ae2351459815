WITH uv AS (SELECT user_id, embedding::DOUBLE[] AS e FROM user_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL)) AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
pv AS (SELECT product_id, embedding::DOUBLE[] AS e FROM product_vectors
       WHERE embedding IS NOT NULL AND len(embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL)) AND list_bool_or(list_transform(embedding, lambda x: x <> 0)) AND product_id IN (SELECT product_id FROM grocery_products)),
iv AS (SELECT user_id, embedding::DOUBLE[] AS e FROM int8_user_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL)) AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
common AS (SELECT user_id, uv.e AS full_e, iv.e AS small_e, list_transform(list_zip(uv.e, iv.e), lambda z: abs(z[1] - z[2])) AS apart FROM uv JOIN iv USING (user_id)),
nearest AS (SELECT side, user_id, product_id, row_number() OVER (PARTITION BY side, user_id ORDER BY 1.0 - list_cosine_similarity(q, p.e), product_id) AS r
  FROM (SELECT 0 AS side, user_id, full_e AS q FROM common UNION ALL SELECT 1, user_id, small_e FROM common) CROSS JOIN pv p QUALIFY r <= 10),
agreed AS (SELECT a.user_id, count(b.r)::DOUBLE / count(*) AS share, max(a.r = 1 AND coalesce(b.r = 1, false))::INT AS same
  FROM nearest a LEFT JOIN nearest b ON b.side = 1 AND b.user_id = a.user_id AND b.product_id = a.product_id WHERE a.side = 0 GROUP BY a.user_id)
SELECT (SELECT count(*) FROM common) AS n_users, (SELECT count(*) FROM uv WHERE user_id NOT IN (SELECT user_id FROM iv)) AS n_only_fp32,
  (SELECT count(*) FROM iv WHERE user_id NOT IN (SELECT user_id FROM uv)) AS n_only_int8, (SELECT avg(list_sum(apart) / 64) FROM common) AS mae,
  (SELECT max(list_max(apart)) FROM common) AS max_abs_error, (SELECT avg(share) FROM agreed) AS mean_overlap_at_10, (SELECT avg(same) FROM agreed) AS same_first_share
