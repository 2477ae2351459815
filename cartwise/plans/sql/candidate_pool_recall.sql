WITH lines AS (
  SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM prior_lines WHERE product_id IS NOT NULL),
prod AS (SELECT DISTINCT product_id, aisle_id, department_id, margin FROM grocery_products),
clean AS (
  SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.order_number,
         p.aisle_id, p.department_id, p.margin
  FROM lines l JOIN basket_orders o ON l.order_id = o.order_id
  LEFT JOIN prod p ON l.product_id = p.product_id
  WHERE p.aisle_id IS NOT NULL AND p.department_id IS NOT NULL),
pairs AS (SELECT user_id, product_id, count(*) AS pair_count, max(order_number) AS last_order FROM clean GROUP BY user_id, product_id),
ustats AS (SELECT user_id, sum(pair_count)::BIGINT AS user_total, max(last_order) AS user_max_order FROM pairs GROUP BY user_id),
reorder AS (SELECT product_id, avg(reordered::DOUBLE) AS reorder_ratio FROM clean GROUP BY product_id),
dept AS (SELECT user_id, department_id, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY user_id) AS affinity FROM clean GROUP BY user_id, department_id),
aisle AS (SELECT user_id, aisle_id, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY user_id) AS affinity FROM clean GROUP BY user_id, aisle_id),
truth AS (
  SELECT DISTINCT t.order_id, o.user_id, t.product_id
  FROM train_lines t JOIN basket_orders o ON t.order_id = o.order_id WHERE t.product_id IS NOT NULL),
sizes AS (SELECT order_id, user_id, count(*) AS n_items FROM truth GROUP BY order_id, user_id),
eval_users AS (SELECT DISTINCT user_id FROM truth),
top_items AS (
  SELECT user_id, product_id, pair_count, row_number() OVER (PARTITION BY user_id ORDER BY pair_count DESC, product_id) AS item_rank
  FROM pairs QUALIFY item_rank <= 80),
hist AS (SELECT t.user_id, t.item_rank AS retrieval_rank, t.product_id, 'history' AS source FROM top_items t JOIN eval_users e ON t.user_id = e.user_id),
pop AS (
  SELECT product_id, count(*) AS n_lines, row_number() OVER (ORDER BY count(*) DESC, product_id) AS popularity_rank
  FROM (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM prior_lines WHERE product_id IS NOT NULL) GROUP BY product_id),
nh AS (SELECT user_id, count(*) AS n_hist FROM hist GROUP BY user_id),
fill AS (
  SELECT e.user_id, p.product_id, p.popularity_rank FROM eval_users e CROSS JOIN pop p
  WHERE p.popularity_rank <= 80
    AND NOT EXISTS (SELECT 1 FROM hist h WHERE h.user_id = e.user_id AND h.product_id = p.product_id)),
filled AS (
  SELECT f.user_id, coalesce(nh.n_hist, 0) + row_number() OVER (PARTITION BY f.user_id ORDER BY f.popularity_rank) AS retrieval_rank,
         f.product_id, 'popular' AS source
  FROM fill f LEFT JOIN nh ON f.user_id = nh.user_id),
cands AS (
  SELECT user_id, retrieval_rank::INTEGER AS retrieval_rank, product_id, source FROM hist
  UNION ALL SELECT user_id, retrieval_rank::INTEGER, product_id, source FROM filled WHERE retrieval_rank <= 80),
per_order AS (
  SELECT s.order_id, s.n_items, coalesce(h.pool_hits, 0) AS pool_hits, coalesce(h.pool_hits, 0)::DOUBLE / s.n_items AS recall
  FROM sizes s LEFT JOIN (
    SELECT t.order_id, count(*) AS pool_hits FROM truth t JOIN cands c ON t.user_id = c.user_id AND t.product_id = c.product_id
    GROUP BY t.order_id) h ON s.order_id = h.order_id)
SELECT count(*) AS n_orders, coalesce(avg(recall), 0.0) AS mean_recall_at_80,
       coalesce(avg(CASE WHEN recall = 1.0 THEN 1.0 ELSE 0.0 END), 0.0) AS full_coverage_share,
       coalesce(avg(CASE WHEN pool_hits = 0 THEN 1.0 ELSE 0.0 END), 0.0) AS zero_coverage_share
FROM per_order
