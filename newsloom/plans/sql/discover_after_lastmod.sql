{frontier}
SELECT run_date, source, pos, url FROM frontier f WHERE EXISTS (SELECT 1 FROM news_sources s WHERE s.source = f.source AND s.strategy = 'after_lastmod')
