WITH {{readings}},
monthly AS (
  SELECT iso_code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, min(country) AS country,
         max(total_vaccinations) AS total_vaccinations, max(people_vaccinated) AS people_vaccinated,
         max(people_fully_vaccinated) AS people_fully_vaccinated, max(total_boosters) AS total_boosters,
         max(people_vaccinated_per_hundred) FILTER (WHERE NOT isnan(people_vaccinated_per_hundred)) AS people_vaccinated_per_hundred,
         count(DISTINCT date) FILTER (WHERE total_vaccinations IS NOT NULL) AS days_reported
  FROM readings WHERE date IS NOT NULL AND iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID')
  GROUP BY ALL
)
SELECT *, total_vaccinations - coalesce(last_value(total_vaccinations IGNORE NULLS) OVER (
            PARTITION BY iso_code ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS doses_added
FROM monthly
