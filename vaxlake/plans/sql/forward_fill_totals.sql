WITH {{readings}},
days AS (
  SELECT iso_code, date, max(total_vaccinations) AS total_vaccinations FROM readings
  WHERE iso_code IS NOT NULL AND date IS NOT NULL
  GROUP BY iso_code, date
),
spans AS (SELECT iso_code, min(date) AS first_date, max(date) AS last_date FROM days GROUP BY iso_code),
calendar AS (
  SELECT iso_code, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS date FROM spans
),
merged AS (
  SELECT c.iso_code, c.date, d.total_vaccinations
  FROM calendar c LEFT JOIN days d ON c.iso_code = d.iso_code AND c.date = d.date
),
filled AS (
  SELECT *, last_value(total_vaccinations IGNORE NULLS) OVER (
              PARTITION BY iso_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_total
  FROM merged
)
SELECT iso_code, date, total_vaccinations, filled_total,
       total_vaccinations IS NULL AND filled_total IS NOT NULL AS filled
FROM filled
