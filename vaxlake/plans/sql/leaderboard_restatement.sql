WITH feed AS (
  SELECT *, {{strict_date:date}} AS day FROM vaccination_reports
),
usable AS (SELECT * FROM feed WHERE iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID') AND day IS NOT NULL),
editions AS (
  SELECT 'final' AS edition, * FROM usable
  UNION ALL
  SELECT 'first', * FROM usable WHERE reported_at::TIMESTAMP < (date_trunc('month', day) + INTERVAL 1 MONTH + INTERVAL 7 DAY)
),
latest AS (
  SELECT * FROM editions QUALIFY row_number() OVER (PARTITION BY edition, iso_code, day ORDER BY reported_at DESC, report_id DESC) = 1
),
monthly AS (
  SELECT edition, country, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, max(total_vaccinations) AS total
  FROM latest WHERE total_vaccinations IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY edition, year, month ORDER BY total DESC, country) AS INTEGER) AS rank FROM monthly
)
SELECT year, month, country,
       max(rank) FILTER (WHERE edition = 'first') AS first_rank, max(total) FILTER (WHERE edition = 'first') AS first_total,
       max(rank) FILTER (WHERE edition = 'final') AS final_rank, max(total) FILTER (WHERE edition = 'final') AS final_total
FROM ranked WHERE rank <= 10 GROUP BY year, month, country
