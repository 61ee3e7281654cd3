WITH d AS (SELECT DISTINCT fetch_id, host, url, CAST(CAST(timezone('UTC', fetched_at) AS DATE) - run_date AS INTEGER) AS delay_days FROM page_fetches)
SELECT host, delay_days, count(*) AS fetches, count(DISTINCT url) AS urls FROM d WHERE delay_days > 0 GROUP BY host, delay_days
