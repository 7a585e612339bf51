WITH {{readings}}
SELECT iso_code, count(*) AS readings, min(date) AS first_date, max(date) AS last_date
FROM readings
WHERE iso_code IS NOT NULL
  AND iso_code NOT IN (SELECT iso_code FROM locations WHERE iso_code IS NOT NULL)
GROUP BY iso_code
