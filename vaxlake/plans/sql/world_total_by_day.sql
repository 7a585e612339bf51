WITH {{readings}},
daily AS (
  SELECT iso_code, date, max(total_vaccinations) AS total
  FROM readings
  WHERE iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID') AND total_vaccinations IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL
),
held AS (
  SELECT iso_code, date, total, lead(date) OVER (PARTITION BY iso_code ORDER BY date) AS until FROM daily
),
calendar AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM daily
),
world AS (
  SELECT c.date, CAST(count(*) FILTER (WHERE h.date = c.date) AS BIGINT) AS locations_reporting, CAST(sum(h.total) AS BIGINT) AS total_vaccinations
  FROM calendar c JOIN held h ON h.date <= c.date AND (h.until IS NULL OR c.date < h.until)
  GROUP BY c.date
)
SELECT date, locations_reporting, total_vaccinations,
       total_vaccinations - lag(total_vaccinations, 1, 0) OVER (ORDER BY date) AS doses_added
FROM world
