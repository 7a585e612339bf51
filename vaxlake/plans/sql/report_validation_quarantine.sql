WITH reports AS (
  SELECT DISTINCT report_id, iso_code, date, reported_at, {{strict_date:date}} AS d FROM vaccination_reports
),
tagged AS (
  SELECT *, CASE WHEN iso_code IS NULL THEN 'missing_code'
                 WHEN d IS NULL THEN 'bad_date'
                 WHEN epoch(reported_at) < epoch(CAST(d AS TIMESTAMP)) THEN 'published_before_date' END AS reason
  FROM reports
)
SELECT report_id, iso_code, date, reported_at, reason FROM tagged WHERE reason IS NOT NULL
