WITH d AS (SELECT DISTINCT fetch_id, url, fetched_at, http_status, body IS NOT NULL AS has_body FROM page_fetches)
SELECT url, fetch_id, fetched_at, http_status, coalesce(http_status = 200 AND has_body, false) AS found,
       CAST(count(*) OVER (PARTITION BY url) AS INTEGER) AS attempts
FROM d QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
