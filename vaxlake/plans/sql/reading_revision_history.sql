WITH keyed AS (
  SELECT DISTINCT iso_code, {{strict_date:date}} AS d, report_id, reported_at,
         row(total_vaccinations, people_vaccinated, people_fully_vaccinated, total_boosters, daily_vaccinations_raw, daily_vaccinations) AS m
  FROM vaccination_reports
),
compared AS (
  SELECT *, lag(m) OVER w AS before, row_number() OVER w AS place
  FROM keyed WHERE iso_code IS NOT NULL AND d IS NOT NULL
  WINDOW w AS (PARTITION BY iso_code, d ORDER BY reported_at, report_id)
),
starts AS (SELECT * FROM compared WHERE place = 1 OR before::VARCHAR <> m::VARCHAR)
SELECT iso_code, d AS date, CAST(row_number() OVER w AS INTEGER) AS version,
       m[1] AS total_vaccinations, m[2] AS people_vaccinated, m[3] AS people_fully_vaccinated, m[4] AS total_boosters,
       m[5] AS daily_vaccinations_raw, m[6] AS daily_vaccinations,
       reported_at AS valid_from, lead(reported_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY iso_code, d ORDER BY reported_at, report_id)
