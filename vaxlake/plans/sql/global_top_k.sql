WITH {{readings}}
SELECT country, iso_code, date, total_vaccinations FROM readings
ORDER BY total_vaccinations DESC NULLS LAST, iso_code ASC NULLS FIRST, date ASC NULLS FIRST, country ASC NULLS FIRST
LIMIT 10
