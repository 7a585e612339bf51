WITH {{readings}},
ranked AS (
  SELECT iso_code, date, daily_vaccinations,
         CAST(row_number() OVER (PARTITION BY iso_code ORDER BY daily_vaccinations DESC, date ASC NULLS LAST) AS INTEGER)
           AS rank
  FROM readings WHERE iso_code IS NOT NULL AND daily_vaccinations IS NOT NULL
)
SELECT iso_code, rank, date, daily_vaccinations FROM ranked WHERE rank <= 5
