WITH {{readings}},
series AS (
  SELECT iso_code, date, min(country) AS country, max(total_vaccinations) AS t, max(people_vaccinated) AS p,
         max(people_fully_vaccinated) AS f, max(total_boosters) AS b
  FROM readings WHERE iso_code IS NOT NULL AND date IS NOT NULL GROUP BY ALL
),
feed AS (
  SELECT *, {{strict_date:date}} AS day FROM vaccination_reports
),
latest AS (
  SELECT * FROM feed WHERE iso_code IS NOT NULL AND day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY iso_code, day ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT coalesce(s.iso_code, l.iso_code) AS iso_code, coalesce(s.date, l.day) AS date, coalesce(s.country, l.country) AS country,
       coalesce(t, l.total_vaccinations) AS total_vaccinations, coalesce(p, l.people_vaccinated) AS people_vaccinated,
       coalesce(f, l.people_fully_vaccinated) AS people_fully_vaccinated, coalesce(b, l.total_boosters) AS total_boosters,
       CASE WHEN t IS NOT NULL THEN 'series' WHEN l.total_vaccinations IS NOT NULL THEN 'feed' END AS total_from
FROM series s FULL JOIN latest l ON s.iso_code = l.iso_code AND s.date = l.day
