SELECT url, CAST(len(string_split(url, '/')) AS INTEGER) AS pieces
FROM (SELECT DISTINCT url FROM page_fetches) WHERE len(string_split(url, '/')) >= 6
