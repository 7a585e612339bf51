WITH elements AS (SELECT country, iso_code, unnest(data) AS r FROM vaccinations),
tagged AS (
  SELECT country, iso_code, r.date AS raw_date,
         CASE WHEN r IS NULL THEN 'null_reading'
              WHEN iso_code IS NULL THEN 'missing_code'
              WHEN CASE WHEN regexp_full_match(r.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) END IS NULL THEN 'bad_date' END AS reason
  FROM elements
)
SELECT country, iso_code, raw_date, reason FROM tagged WHERE reason IS NOT NULL
