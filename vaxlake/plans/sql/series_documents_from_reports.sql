WITH feed AS (
  SELECT *, {{strict_date:date}} AS day FROM vaccination_reports
),
latest AS (
  SELECT * FROM feed WHERE iso_code IS NOT NULL AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY iso_code, day ORDER BY reported_at DESC, report_id DESC) = 1
),
names AS (
  SELECT iso_code, country FROM latest GROUP BY iso_code, country
  QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY count(*) DESC, country) = 1
)
SELECT n.country, l.iso_code, CAST(count(*) OVER (PARTITION BY l.iso_code) AS INTEGER) AS readings,
       CAST(row_number() OVER (PARTITION BY l.iso_code ORDER BY day) - 1 AS INTEGER) AS pos, strftime(day, '%Y-%m-%d') AS date,
       total_vaccinations, people_vaccinated, people_fully_vaccinated, total_boosters, daily_vaccinations_raw, daily_vaccinations
FROM latest l JOIN names n USING (iso_code)
