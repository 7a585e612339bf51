WITH {{readings}}
SELECT country, iso_code, date, total_vaccinations FROM readings
WHERE iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID') AND total_vaccinations IS NOT NULL
