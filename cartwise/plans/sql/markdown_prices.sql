SELECT product_id, price AS base_price, stock AS inventory_level,
  printf('%.2f', price * (1.0 - CASE WHEN stock > 100 THEN 0.05 ELSE 0.0 END))::DOUBLE AS recommended_price,
  CASE WHEN stock > 100 THEN 8.2 ELSE 0.0 END AS expected_revenue_uplift_percent,
  stock > 100 AS is_marked_down
FROM (SELECT DISTINCT product_id, price, stock FROM grocery_products) WHERE price IS NOT NULL AND stock IS NOT NULL
