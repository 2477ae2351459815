WITH pe AS (SELECT DISTINCT product_id AS id FROM grocery_products WHERE product_id IS NOT NULL),
ue AS (SELECT DISTINCT user_id AS id FROM basket_orders WHERE user_id IS NOT NULL),
pvv AS (SELECT product_id AS id, coalesce(embedding IS NOT NULL AND len(embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL)) AND list_bool_or(list_transform(embedding, lambda x: x <> 0)), false) AS ok FROM product_vectors),
uvv AS (SELECT user_id AS id, coalesce(embedding IS NOT NULL AND len(embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL)) AND list_bool_or(list_transform(embedding, lambda x: x <> 0)), false) AS ok FROM user_vectors)
SELECT 'product' AS entity, (SELECT count(*) FROM pe) AS n_entities, (SELECT max(id) FROM pe) AS max_id,
  (SELECT count(*) FROM pvv) AS n_vectors, (SELECT count(*) FROM pvv WHERE ok) AS n_valid,
  (SELECT count(*) FROM pe WHERE id NOT IN (SELECT id FROM pvv WHERE ok)) AS n_missing,
  (SELECT count(*) FROM pvv WHERE id NOT IN (SELECT id FROM pe)) AS n_orphan,
  (SELECT count(*) FROM pe WHERE id NOT IN (SELECT id FROM pvv WHERE ok)) = 0 AS covered
UNION ALL
SELECT 'user', (SELECT count(*) FROM ue), (SELECT max(id) FROM ue), (SELECT count(*) FROM uvv), (SELECT count(*) FROM uvv WHERE ok),
  (SELECT count(*) FROM ue WHERE id NOT IN (SELECT id FROM uvv WHERE ok)),
  (SELECT count(*) FROM uvv WHERE id NOT IN (SELECT id FROM ue)),
  (SELECT count(*) FROM ue WHERE id NOT IN (SELECT id FROM uvv WHERE ok)) = 0
