WITH users AS (SELECT DISTINCT user_id FROM basket_orders),
st AS (
  SELECT CASE WHEN v.user_id IS NULL THEN 'missing'
              WHEN NOT coalesce(v.embedding IS NOT NULL AND len(v.embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL)) AND list_bool_or(list_transform(embedding, lambda x: x <> 0)), false) THEN 'unusable'
              WHEN v.cached_at <= TIMESTAMPTZ '2026-03-16 00:00:00+00' AND TIMESTAMPTZ '2026-03-16 00:00:00+00' < v.cached_at + INTERVAL 600 SECOND THEN 'fresh'
              ELSE 'expired' END AS state
  FROM users u LEFT JOIN user_vectors v ON u.user_id = v.user_id),
states AS (SELECT unnest(['fresh', 'expired', 'unusable', 'missing']) AS state)
SELECT s.state, count(st.state) AS n_users FROM states s LEFT JOIN st ON s.state = st.state GROUP BY s.state
