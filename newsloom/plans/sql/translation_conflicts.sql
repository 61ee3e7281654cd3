SELECT text, target_lang, CAST(count(DISTINCT translated) AS INTEGER) AS versions, list_sort(list(DISTINCT engine)) AS engines, max(created_at) AS last_at
FROM translation_memory WHERE translated IS NOT NULL GROUP BY text, target_lang HAVING count(DISTINCT translated) >= 2
