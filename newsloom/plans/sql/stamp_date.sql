SELECT DISTINCT fetch_id, strftime(run_date, '%Y-%m-%d') AS day, 'news_data_' || strftime(run_date, '%Y-%m-%d') || '.csv' AS file_name
FROM page_fetches
