{frontier}
SELECT DISTINCT a.run_date, a.source, a.url FROM frontier a
WHERE a.run_date > (SELECT min(run_date) FROM sitemap_fetches)
  AND NOT EXISTS (SELECT 1 FROM frontier b WHERE b.source = a.source AND b.url = a.url AND b.run_date = a.run_date - INTERVAL 1 DAY)
