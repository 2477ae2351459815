SELECT method, path, status, count(*) AS n_requests, avg(latency_ms) AS mean_ms, quantile_cont(latency_ms, 0.99) AS p99_ms
FROM request_log GROUP BY method, path, status
