WITH {{readings}},
monthly AS (
  SELECT country, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         max(total_vaccinations) AS total_vaccinations
  FROM readings
  WHERE iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID') AND total_vaccinations IS NOT NULL
    AND date IS NOT NULL
  GROUP BY ALL
),
added AS (
  SELECT year, month, country,
         total_vaccinations - coalesce(lag(total_vaccinations) OVER (PARTITION BY country ORDER BY year, month), 0)
           AS vaccinations_added
  FROM monthly
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month
                                    ORDER BY vaccinations_added DESC, country ASC) AS INTEGER) AS rank_vaccination
  FROM added
)
SELECT year, month, country, vaccinations_added, rank_vaccination
FROM ranked WHERE rank_vaccination <= 10
ORDER BY year, month, rank_vaccination
