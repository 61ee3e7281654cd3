WITH d AS (SELECT DISTINCT fetch_id, host, elapsed_ms FROM page_fetches),
r AS (SELECT host, elapsed_ms, row_number() OVER (PARTITION BY host ORDER BY elapsed_ms) AS rk, count(*) OVER (PARTITION BY host) AS n FROM d)
SELECT host, max(n) AS fetches,
  CAST(min(elapsed_ms) FILTER (WHERE rk >= ceil(0.5 * n)) AS INTEGER) AS p50,
  CAST(min(elapsed_ms) FILTER (WHERE rk >= ceil(0.95 * n)) AS INTEGER) AS p95,
  CAST(max(elapsed_ms) AS INTEGER) AS max, avg(elapsed_ms) AS mean_ms
FROM r GROUP BY host
