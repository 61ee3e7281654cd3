{frontier}
SELECT * FROM (SELECT run_date, CAST(row_number() OVER (PARTITION BY run_date ORDER BY source_rank, source, pos) - 1 AS BIGINT) AS seq, source, pos, url FROM frontier) WHERE seq < 100
