WITH attempts AS (SELECT * FROM translation_memory UNION ALL SELECT * FROM regional_translation_memory),
answers AS (
  SELECT text, target_lang, engine, arg_max(translated, (created_at, entry_id, translated)) AS answer
  FROM attempts WHERE translated IS NOT NULL GROUP BY text, target_lang, engine),
words AS (
  SELECT text, target_lang, engine, list_filter(list_distinct(string_split_regex(lower(answer), '\s+')), lambda w: w <> '') AS words
  FROM answers),
scores AS (
  SELECT a.text, a.target_lang, a.engine,
    avg(CASE WHEN len(list_concat(a.words, b.words)) = 0 THEN 1.0
        ELSE len(list_intersect(a.words, b.words)) / len(list_distinct(list_concat(a.words, b.words))) END) AS score
  FROM words a JOIN words b ON a.text = b.text AND a.target_lang = b.target_lang AND a.engine <> b.engine
  GROUP BY a.text, a.target_lang, a.engine)
SELECT target_lang, engine, count(*) AS texts, avg(score) AS agreement FROM scores GROUP BY target_lang, engine
