WITH {{readings}},
days AS (
  SELECT iso_code, date, max(total_vaccinations) AS total_vaccinations FROM readings
  WHERE iso_code IS NOT NULL AND date IS NOT NULL AND total_vaccinations IS NOT NULL
  GROUP BY iso_code, date
),
lagged AS (
  SELECT *, lag(date) OVER (PARTITION BY iso_code ORDER BY date) AS previous_date,
            lag(total_vaccinations) OVER (PARTITION BY iso_code ORDER BY date) AS previous_total
  FROM days
)
SELECT iso_code, date, total_vaccinations, previous_date, previous_total FROM lagged
WHERE total_vaccinations < previous_total
