WITH baskets AS (SELECT DISTINCT order_id, product_id FROM prior_lines WHERE product_id IS NOT NULL),
sizes AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (SELECT x.product_id, y.product_id AS partner_id, count(*) AS n_both FROM baskets x JOIN baskets y USING (order_id)
  WHERE x.product_id <> y.product_id GROUP BY ALL),
scored AS (SELECT p.*, n_both::DOUBLE / (a.n + b.n - n_both) AS similarity FROM pairs p JOIN sizes a USING (product_id) JOIN sizes b ON b.product_id = partner_id)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, partner_id))::INT AS partner_rank, partner_id, n_both, similarity
FROM scored QUALIFY partner_rank <= 10
