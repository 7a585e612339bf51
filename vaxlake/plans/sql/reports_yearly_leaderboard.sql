WITH {{s_location}},
keyed AS (
  SELECT *, {{strict_date:date}} AS d FROM vaccination_reports
),
ranked_reports AS (
  SELECT *, row_number() OVER (PARTITION BY iso_code, d ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM keyed WHERE iso_code IS NOT NULL AND d IS NOT NULL
),
latest AS (SELECT country, iso_code, d AS date, total_vaccinations FROM ranked_reports WHERE rn = 1),
eligible AS (
  SELECT * FROM latest
  WHERE iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID') AND total_vaccinations IS NOT NULL
),
yearly AS (
  SELECT e.country, CAST(year(e.date) AS INTEGER) AS year, e.iso_code, l.vaccines, l.qty_vaccines,
         max(e.total_vaccinations) AS total_vaccinations
  FROM eligible e LEFT JOIN s_location l ON e.iso_code = l.iso_code
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_vaccinations DESC, qty_vaccines DESC NULLS LAST,
            country ASC NULLS FIRST, iso_code ASC NULLS FIRST, vaccines ASC NULLS FIRST) AS INTEGER) AS rank_top
  FROM yearly
)
SELECT rank_top, year, country, total_vaccinations, vaccines FROM ranked WHERE rank_top <= 10
