SELECT url, string_split(url, '.')[2] AS website FROM (SELECT DISTINCT url FROM page_fetches)
