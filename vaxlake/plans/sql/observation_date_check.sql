WITH {{readings}},
last AS (
  SELECT iso_code, max(date) AS last_reading_date FROM readings
  WHERE iso_code IS NOT NULL AND date IS NOT NULL GROUP BY iso_code
),
rows AS (
  SELECT DISTINCT iso_code, location, last_observation_date,
         {{strict_date:last_observation_date}} AS stated
  FROM locations WHERE iso_code IS NOT NULL
)
SELECT r.iso_code, r.location, r.last_observation_date, r.stated, l.last_reading_date,
       CASE WHEN r.stated IS NULL THEN 'bad_date'
            WHEN l.last_reading_date IS NULL THEN 'no_readings'
            WHEN r.stated = l.last_reading_date THEN 'match'
            WHEN r.stated < l.last_reading_date THEN 'stale'
            ELSE 'ahead' END AS status
FROM rows r LEFT JOIN last l ON r.iso_code = l.iso_code
