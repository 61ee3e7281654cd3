{frontier}
SELECT p.run_date, p.source, CAST(count(f.url) AS BIGINT) AS urls, CAST(count(DISTINCT f.url) AS BIGINT) AS distinct_urls
FROM (SELECT DISTINCT s.source, d.run_date FROM news_sources s CROSS JOIN (SELECT DISTINCT run_date FROM sitemap_fetches) d WHERE s.active) p
LEFT JOIN frontier f ON f.run_date = p.run_date AND f.source = p.source GROUP BY p.run_date, p.source
