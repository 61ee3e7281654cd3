{frontier}
SELECT url, min(run_date) AS first_seen, max(run_date) AS last_seen, CAST(count(DISTINCT run_date) AS INTEGER) AS days, CAST(count(*) AS BIGINT) AS listings, CAST(count(DISTINCT source) AS INTEGER) AS sources, count(DISTINCT run_date) > 1 AS relisted FROM frontier GROUP BY url
