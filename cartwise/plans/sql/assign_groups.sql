SELECT user_id,
  CASE WHEN ((user_id % 2) + 2) % 2 = 0 THEN 'control' ELSE 'margin_boost' END AS group_name,
  CASE WHEN ((user_id % 2) + 2) % 2 = 0 THEN 'A (Control)' ELSE 'B (Margin Boost)' END AS variant_label,
  CASE WHEN ((user_id % 2) + 2) % 2 = 0 THEN 0.92 ELSE 0.86 END::DOUBLE AS w_relevance,
  CASE WHEN ((user_id % 2) + 2) % 2 = 0 THEN 0.05 ELSE 0.10 END::DOUBLE AS w_margin,
  CASE WHEN ((user_id % 2) + 2) % 2 = 0 THEN 0.03 ELSE 0.04 END::DOUBLE AS w_inventory
FROM (SELECT DISTINCT user_id FROM basket_orders WHERE user_id IS NOT NULL)
