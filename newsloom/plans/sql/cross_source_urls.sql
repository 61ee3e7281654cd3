{frontier}
SELECT url, list_sort(list(DISTINCT source)) AS sources FROM frontier GROUP BY url HAVING count(DISTINCT source) >= 2
