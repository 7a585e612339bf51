WITH keyed AS (
  SELECT *, {{strict_date:date}} AS d FROM vaccination_reports
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY iso_code, d ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM keyed WHERE iso_code IS NOT NULL AND d IS NOT NULL
)
SELECT iso_code, d AS date, country, total_vaccinations, people_vaccinated, people_fully_vaccinated,
       total_boosters, daily_vaccinations_raw, daily_vaccinations, source, report_id, reported_at
FROM ranked WHERE rn = 1
