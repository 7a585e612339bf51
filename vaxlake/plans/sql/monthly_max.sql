WITH {{readings}}
SELECT country, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       max(total_vaccinations) AS total_vaccinations
FROM readings
WHERE iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID') AND total_vaccinations IS NOT NULL
GROUP BY ALL
