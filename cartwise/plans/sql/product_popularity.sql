SELECT product_id, count(*) AS n_lines, row_number() OVER (ORDER BY count(*) DESC, product_id)::INTEGER AS popularity_rank
FROM (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM prior_lines WHERE product_id IS NOT NULL)
GROUP BY product_id
