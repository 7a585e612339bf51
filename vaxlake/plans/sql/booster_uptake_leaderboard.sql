WITH {{readings}},
monthly AS (
  SELECT r.country, CAST(year(r.date) AS INTEGER) AS year, CAST(month(r.date) AS INTEGER) AS month,
         max(100 * r.total_boosters / p.population) AS boosters_per_hundred
  FROM readings r JOIN populations p USING (iso_code)
  WHERE NOT starts_with(r.iso_code, 'OWID') AND r.total_boosters IS NOT NULL AND p.population > 0
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY boosters_per_hundred DESC, country) AS INTEGER) AS rank_vaccination
  FROM monthly
)
SELECT year, month, country, boosters_per_hundred, rank_vaccination
FROM ranked WHERE rank_vaccination <= 10
ORDER BY year NULLS FIRST, month NULLS FIRST, rank_vaccination
