{frontier}
SELECT first_seen, source, CAST(count(*) AS BIGINT) AS new_urls FROM (SELECT source, url, min(run_date) AS first_seen FROM frontier GROUP BY source, url) GROUP BY first_seen, source
