WITH d AS (SELECT DISTINCT fetch_id, body FROM sitemap_fetches WHERE body IS NOT NULL),
x AS (SELECT fetch_id, unnest(regexp_extract_all(body, '<loc\s*>((?:[^<]|<!\[CDATA\[.*?\]\]>)*)</loc\s*>', 1)) AS raw,
             generate_subscripts(regexp_extract_all(body, '<loc\s*>((?:[^<]|<!\[CDATA\[.*?\]\]>)*)</loc\s*>', 1), 1) - 1 AS pos FROM d)
SELECT fetch_id, CAST(pos AS INTEGER) AS pos, regexp_replace(CASE WHEN raw LIKE '%<![CDATA[%' THEN replace(replace(raw, '<![CDATA[', ''), ']]>', '')
  ELSE replace(replace(replace(replace(replace(raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END, '^\s+|\s+$', '', 'g') AS loc
FROM x
