WITH {{readings}}
SELECT iso_code, date, total_vaccinations, country FROM readings
ORDER BY iso_code ASC NULLS FIRST, date ASC NULLS FIRST, total_vaccinations ASC NULLS FIRST, country ASC NULLS FIRST
