{frontier}
, counts AS (
  SELECT p.run_date, p.source, count(f.url) AS urls
  FROM (SELECT DISTINCT s.source, d.run_date FROM news_sources s CROSS JOIN (SELECT DISTINCT run_date FROM sitemap_fetches) d WHERE s.active) p
  LEFT JOIN frontier f ON f.run_date = p.run_date AND f.source = p.source GROUP BY p.run_date, p.source
), prev AS (
  SELECT c.source, c.run_date, c.urls, list_sort(list(q.urls)) AS l, count(q.urls) AS n
  FROM counts c JOIN counts q ON q.source = c.source AND q.run_date BETWEEN c.run_date - INTERVAL 7 DAY AND c.run_date - INTERVAL 1 DAY
  GROUP BY c.source, c.run_date, c.urls
)
SELECT source, run_date, CAST(urls AS BIGINT) AS urls, CAST(l[4] AS BIGINT) AS median_7 FROM prev WHERE n = 7 AND urls * 2 < l[4]
