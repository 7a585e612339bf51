WITH raw AS (
  SELECT r.date AS raw_date FROM (SELECT unnest(data) AS r FROM vaccinations)
  UNION
  SELECT last_observation_date FROM locations
)
SELECT raw_date, CASE WHEN regexp_full_match(raw_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(raw_date, '%Y-%m-%d') AS DATE) END AS parsed FROM raw
