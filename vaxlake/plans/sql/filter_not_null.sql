WITH {{readings}}
SELECT country, iso_code, date, total_vaccinations FROM readings WHERE total_vaccinations IS NOT NULL
