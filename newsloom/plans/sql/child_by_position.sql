WITH d AS (SELECT DISTINCT fetch_id, source_id, body FROM sitemap_fetches
           WHERE http_status = 200 AND body IS NOT NULL
             AND regexp_extract(body, '^\s*(?:<\?[^?]*\?>\s*)?<([A-Za-z_][A-Za-z0-9_:.\-]*)', 1) = 'sitemapindex'),
r AS (SELECT d.fetch_id, regexp_extract_all(d.body, '<loc\s*>((?:[^<]|<!\[CDATA\[.*?\]\]>)*)</loc\s*>', 1)[coalesce(s.child_index, 1) + 1] AS raw
      FROM d LEFT JOIN news_sources s ON s.source_id = d.source_id)
SELECT fetch_id, regexp_replace(CASE WHEN raw LIKE '%<![CDATA[%' THEN replace(replace(raw, '<![CDATA[', ''), ']]>', '')
  ELSE replace(replace(replace(replace(replace(raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END, '^\s+|\s+$', '', 'g') AS child_url
FROM r
