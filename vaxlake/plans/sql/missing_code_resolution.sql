WITH named AS (
  SELECT country, count(*) AS documents, 0 AS reports FROM vaccinations WHERE iso_code IS NULL GROUP BY country
  UNION ALL
  SELECT country, 0, count(DISTINCT report_id) FROM vaccination_reports WHERE iso_code IS NULL GROUP BY country
),
names AS (SELECT country, CAST(sum(documents) AS BIGINT) AS documents, CAST(sum(reports) AS BIGINT) AS reports FROM named GROUP BY country)
SELECT country, documents, reports, count(DISTINCT l.iso_code) AS candidates,
       CASE WHEN count(DISTINCT l.iso_code) = 1 THEN min(l.iso_code) END AS iso_code
FROM names LEFT JOIN locations l ON lower(trim(l.location, ' ')) = lower(trim(country, ' '))
GROUP BY country, documents, reports
