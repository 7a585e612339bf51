WITH {{readings}},
monthly AS (
  SELECT country, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         max(total_vaccinations) AS total_vaccinations
  FROM readings
  WHERE iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID') AND total_vaccinations IS NOT NULL
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month
                                    ORDER BY total_vaccinations DESC, country ASC) AS INTEGER) AS rank_vaccination
  FROM monthly
)
SELECT year, month, country, total_vaccinations, rank_vaccination
FROM ranked WHERE rank_vaccination <= 10
ORDER BY year NULLS FIRST, month NULLS FIRST, rank_vaccination
