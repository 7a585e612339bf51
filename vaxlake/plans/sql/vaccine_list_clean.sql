WITH trimmed AS (
  SELECT location, iso_code, vaccines AS raw,
         list_filter(list_transform(string_split(vaccines, ','),
                                    lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')),
                     lambda x: x <> '') AS items
  FROM locations
),
cleaned AS (
  SELECT location, iso_code, raw, list_filter(items, lambda x, i: list_position(items, x) = i) AS vaccines FROM trimmed
)
SELECT location, iso_code,
       CASE WHEN raw IS NULL THEN NULL ELSE vaccines END AS vaccines,
       CASE WHEN raw IS NULL THEN NULL ELSE CAST(len(vaccines) AS INTEGER) END AS qty_vaccines
FROM cleaned
