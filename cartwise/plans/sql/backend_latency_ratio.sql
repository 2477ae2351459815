WITH s AS (
  SELECT backend, count(*) AS n_requests, avg(latency_ms) AS mean_ms, quantile_cont(latency_ms, 0.99) AS p99_ms
  FROM request_log WHERE backend IS NOT NULL AND status = 200 GROUP BY backend)
SELECT backend, n_requests, mean_ms, p99_ms,
  mean_ms / (SELECT max(mean_ms) FROM s WHERE backend = 'fp32') AS ratio_to_fp32
FROM s
