WITH p AS (SELECT DISTINCT product_id, product_name, aisle_id, department_id, price, margin, stock FROM grocery_products),
f AS (
  SELECT *, coalesce(price, (500 + ((product_id % 4501 + 4501) % 4501 * 7919 + 42) % 4501) / 100.0) AS fprice
  FROM p)
SELECT product_id, product_name, aisle_id, department_id, fprice AS price,
  coalesce(margin, printf('%.2f', fprice * ((1000 + ((product_id % 2001 + 2001) % 2001 * 104729 + 42) % 2001) / 10000.0))::DOUBLE) AS margin,
  coalesce(stock, (50 + ((product_id % 451 + 451) % 451 * 1299709 + 42) % 451)::INTEGER) AS stock
FROM f
