WITH {{readings}}
SELECT DISTINCT location, iso_code FROM locations
WHERE iso_code IS NULL OR iso_code NOT IN (SELECT iso_code FROM readings WHERE iso_code IS NOT NULL)
