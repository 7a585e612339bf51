WITH reports AS (
  SELECT DISTINCT report_id, iso_code, {{strict_date:date}} AS d, reported_at FROM vaccination_reports
),
delays AS (
  SELECT iso_code, CAST(floor((epoch(reported_at) - epoch(CAST(d AS TIMESTAMP))) / 3600) AS BIGINT) AS delay
  FROM reports WHERE iso_code IS NOT NULL AND d IS NOT NULL
)
SELECT iso_code, count(*) AS reports, count(*) FILTER (WHERE delay > 7 * 24) AS late_reports,
       count(*) FILTER (WHERE delay < 0) AS early_reports, max(delay) AS max_delay_hours
FROM delays GROUP BY iso_code
