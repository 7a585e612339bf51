WITH {{readings}}, {{s_location}},
eligible AS (
  SELECT country, iso_code, date, total_vaccinations FROM readings
  WHERE iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID') AND total_vaccinations IS NOT NULL
),
yearly AS (
  SELECT e.country, CAST(year(e.date) AS INTEGER) AS year, e.iso_code, l.vaccines, l.qty_vaccines,
         max(e.total_vaccinations) AS total_vaccinations
  FROM eligible e LEFT JOIN s_location l ON e.iso_code = l.iso_code
  GROUP BY ALL
)
SELECT country, year, iso_code, vaccines, qty_vaccines, total_vaccinations,
       CAST(row_number() OVER (PARTITION BY year ORDER BY total_vaccinations DESC, qty_vaccines DESC NULLS LAST,
            country ASC NULLS FIRST, iso_code ASC NULLS FIRST, vaccines ASC NULLS FIRST) AS INTEGER) AS rank_top
FROM yearly
