WITH reports AS (SELECT DISTINCT report_id, iso_code FROM vaccination_reports),
per_code AS (SELECT iso_code, count(*) AS reports FROM reports GROUP BY iso_code)
SELECT iso_code, reports, CAST(reports AS DOUBLE) / (SELECT count(*) FROM reports) AS share
FROM per_code WHERE iso_code IS NOT NULL
ORDER BY reports DESC, iso_code ASC
LIMIT 10
