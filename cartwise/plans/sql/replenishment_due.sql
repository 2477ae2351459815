WITH days AS (SELECT o.order_id, o.user_id, sum(coalesce(e.days_since_prior_order, 0)) AS day
  FROM basket_orders o JOIN basket_orders e ON e.user_id = o.user_id AND e.order_number <= o.order_number GROUP BY ALL),
latest AS (SELECT user_id, max(day) AS last_day FROM days GROUP BY user_id),
bought AS (SELECT DISTINCT order_id, product_id FROM prior_lines WHERE product_id IS NOT NULL),
repeated AS (SELECT user_id, product_id, count(*) AS n_orders, (max(day) - min(day)) / (count(*) - 1) AS avg_gap_days, max(day) AS last_bought
  FROM bought JOIN days USING (order_id) GROUP BY ALL HAVING count(*) > 1)
SELECT user_id, product_id, n_orders, avg_gap_days, last_day - last_bought AS days_since_last, last_day - last_bought >= avg_gap_days AS is_due
FROM repeated JOIN latest USING (user_id)
