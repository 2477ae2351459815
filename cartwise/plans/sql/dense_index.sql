SELECT 'user' AS kind, user_id AS id, row_number() OVER (ORDER BY user_id) - 1 AS idx FROM (SELECT DISTINCT user_id FROM basket_orders WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'product', product_id, row_number() OVER (ORDER BY product_id) - 1 FROM (SELECT DISTINCT product_id FROM grocery_products WHERE product_id IS NOT NULL)
