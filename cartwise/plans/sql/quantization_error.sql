WITH valid AS (SELECT product_id, embedding FROM product_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64),
params AS (
  SELECT least(coalesce(min(list_min(embedding))::DOUBLE, 0.0), 0.0) AS lo, greatest(coalesce(max(list_max(embedding))::DOUBLE, 0.0), 0.0) AS hi FROM valid),
sc AS (SELECT lo, hi, CASE WHEN hi > lo THEN (hi - lo) / 255.0 ELSE 1.0 END AS scale FROM params),
zp AS (SELECT lo, hi, scale, least(greatest(round_even(-lo / scale, 0), 0.0), 255.0)::INTEGER AS zero_point FROM sc),
codes AS (
  SELECT v.product_id, v.embedding,
    list_transform(v.embedding, lambda x: least(greatest(round_even(x::DOUBLE / z.scale, 0) + z.zero_point, 0.0), 255.0)::INTEGER) AS codes,
    z.scale, z.zero_point
  FROM valid v CROSS JOIN zp z),
errs AS (
  SELECT unnest(list_transform(list_zip(embedding, codes), lambda t: abs(t[1]::DOUBLE - (t[2] - zero_point)::DOUBLE * scale))) AS err FROM codes)
SELECT (SELECT count(*) FROM codes) AS n_vectors, avg(err) AS mae, max(err) AS max_abs_error FROM errs
