WITH {{readings}},
days AS (SELECT DISTINCT iso_code, date FROM readings WHERE iso_code IS NOT NULL AND date IS NOT NULL),
gaps AS (
  SELECT iso_code, date, (date - lag(date) OVER (PARTITION BY iso_code ORDER BY date)) - 1 AS gap FROM days
)
SELECT iso_code, min(date) AS first_date, max(date) AS last_date, count(*) AS reading_days,
       CAST((max(date) - min(date)) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_days
FROM gaps GROUP BY iso_code
