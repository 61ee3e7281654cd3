WITH d AS (SELECT DISTINCT fetch_id, host, run_date, http_status, body IS NOT NULL AS has_body FROM page_fetches)
SELECT host, run_date, count(*) AS fetches,
  count(*) FILTER (WHERE http_status = 200 AND has_body) AS ok,
  count(*) FILTER (WHERE http_status BETWEEN 400 AND 499) AS http_4xx,
  count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS http_5xx,
  count(*) FILTER (WHERE http_status IS NOT NULL AND NOT (http_status = 200 AND has_body) AND NOT http_status BETWEEN 400 AND 599) AS other,
  count(*) FILTER (WHERE http_status IS NULL) AS transport,
  (count(*) - count(*) FILTER (WHERE http_status = 200 AND has_body)) / count(*) AS error_rate
FROM d GROUP BY host, run_date
