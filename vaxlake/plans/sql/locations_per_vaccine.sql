WITH trimmed AS (
  SELECT iso_code,
         list_filter(list_transform(string_split(vaccines, ','),
                                    lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')),
                     lambda x: x <> '') AS items
  FROM locations
  WHERE iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID') AND vaccines IS NOT NULL
),
items AS (SELECT iso_code, unnest(items) AS vaccine FROM trimmed)
SELECT vaccine, count(DISTINCT iso_code) AS locations FROM items GROUP BY vaccine
