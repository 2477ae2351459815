WITH users AS (SELECT DISTINCT user_id FROM basket_orders WHERE user_id IS NOT NULL),
live AS (
  SELECT user_id, group_name, assigned_at FROM group_assignments
  WHERE experiment_id = 'rerank_weights_v1' AND assigned_at <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
    AND TIMESTAMPTZ '2026-03-16 00:00:00+00' < assigned_at + INTERVAL 604800 SECOND),
resolved AS (
  SELECT u.user_id, 'rerank_weights_v1' AS experiment_id,
    coalesce(l.group_name, CASE WHEN ((u.user_id % 2) + 2) % 2 = 0 THEN 'control' ELSE 'margin_boost' END) AS group_name,
    coalesce(l.assigned_at, TIMESTAMPTZ '2026-03-16 00:00:00+00') AS assigned_at,
    CASE WHEN l.user_id IS NULL THEN 'new' ELSE 'stored' END AS source
  FROM users u LEFT JOIN live l ON u.user_id = l.user_id)
SELECT group_name, source, count(*) AS n_users,
  count(*) FILTER (WHERE group_name <> CASE WHEN ((user_id % 2) + 2) % 2 = 0 THEN 'control' ELSE 'margin_boost' END) AS n_off_rule
FROM resolved GROUP BY group_name, source
