WITH d AS (SELECT DISTINCT * FROM translation_memory WHERE translated IS NOT NULL)
SELECT text, target_lang, translated, entry_id, created_at,
  CAST(count(DISTINCT translated) OVER (PARTITION BY text, target_lang) AS INTEGER) AS versions
FROM d QUALIFY row_number() OVER (PARTITION BY text, target_lang ORDER BY created_at DESC, entry_id DESC) = 1
