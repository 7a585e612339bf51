WITH {{readings}}, {{s_location}},
eligible AS (
  SELECT country, iso_code, date, total_vaccinations_per_hundred FROM readings
  WHERE iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID') AND total_vaccinations_per_hundred IS NOT NULL
),
yearly AS (
  SELECT e.country, CAST(year(e.date) AS INTEGER) AS year, e.iso_code, l.vaccines, l.qty_vaccines,
         max(e.total_vaccinations_per_hundred) AS total_vaccinations_per_hundred
  FROM eligible e LEFT JOIN s_location l ON e.iso_code = l.iso_code
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_vaccinations_per_hundred DESC, qty_vaccines DESC NULLS LAST,
            country ASC NULLS FIRST, iso_code ASC NULLS FIRST, vaccines ASC NULLS FIRST) AS INTEGER) AS rank_top
  FROM yearly
)
SELECT rank_top, year, country, total_vaccinations_per_hundred, vaccines FROM ranked WHERE rank_top <= 10
