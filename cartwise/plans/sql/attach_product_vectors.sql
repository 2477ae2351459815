SELECT p.product_id, p.product_name, p.aisle_id, p.department_id, p.price, p.margin, p.stock,
  CASE WHEN v.embedding IS NOT NULL AND len(v.embedding) = 64 THEN v.embedding END AS embedding
FROM (SELECT DISTINCT * FROM grocery_products) p LEFT JOIN product_vectors v ON p.product_id = v.product_id
