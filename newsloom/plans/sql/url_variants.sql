SELECT canonical, list_sort(list(url)) AS variants FROM (
  SELECT url, lower(regexp_replace(regexp_replace(url, '[?#].*$', ''), '/$', '')) AS canonical FROM (SELECT DISTINCT url FROM page_fetches)
) GROUP BY canonical HAVING count(*) >= 2
