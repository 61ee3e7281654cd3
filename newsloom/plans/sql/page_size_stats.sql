WITH d AS (SELECT DISTINCT fetch_id, host, length(body) AS chars, NOT contains(lower(body), '</html>') AS truncated FROM page_fetches WHERE body IS NOT NULL)
SELECT host, count(*) AS pages, CAST(sum(chars) AS BIGINT) AS total_chars, CAST(max(chars) AS BIGINT) AS max_chars, count(*) FILTER (WHERE truncated) AS truncated
FROM d GROUP BY host
