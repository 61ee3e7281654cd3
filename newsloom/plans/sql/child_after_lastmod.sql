WITH d AS (SELECT DISTINCT fetch_id, body FROM sitemap_fetches
           WHERE http_status = 200 AND body IS NOT NULL
             AND regexp_extract(body, '^\s*(?:<\?[^?]*\?>\s*)?<([A-Za-z_][A-Za-z0-9_:.\-]*)', 1) = 'sitemapindex'),
r AS (SELECT fetch_id, CASE WHEN regexp_matches(body, '(?s)<lastmod[\s/>].*?<loc\s*>((?:[^<]|<!\[CDATA\[.*?\]\]>)*)</loc\s*>')
        THEN regexp_extract(body, '(?s)<lastmod[\s/>].*?<loc\s*>((?:[^<]|<!\[CDATA\[.*?\]\]>)*)</loc\s*>', 1) END AS raw FROM d)
SELECT fetch_id, regexp_replace(CASE WHEN raw LIKE '%<![CDATA[%' THEN replace(replace(raw, '<![CDATA[', ''), ']]>', '')
  ELSE replace(replace(replace(replace(replace(raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END, '^\s+|\s+$', '', 'g') AS child_url
FROM r
