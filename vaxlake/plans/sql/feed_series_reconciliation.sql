WITH {{readings}},
series AS (
  SELECT iso_code, date, max(total_vaccinations) AS series_total FROM readings
  WHERE iso_code IS NOT NULL AND date IS NOT NULL GROUP BY iso_code, date
),
keyed AS (SELECT *, {{strict_date:date}} AS d FROM vaccination_reports),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY iso_code, d ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM keyed WHERE iso_code IS NOT NULL AND d IS NOT NULL
),
feed AS (SELECT iso_code, d AS date, total_vaccinations AS feed_total FROM ranked WHERE rn = 1),
joined AS (
  SELECT coalesce(s.iso_code, f.iso_code) AS iso_code, coalesce(s.date, f.date) AS date,
         s.series_total, f.feed_total, s.iso_code IS NOT NULL AS has_s, f.iso_code IS NOT NULL AS has_f
  FROM series s FULL OUTER JOIN feed f ON s.iso_code = f.iso_code AND s.date = f.date
)
SELECT iso_code, date, series_total, feed_total, feed_total - series_total AS difference,
       CASE WHEN NOT has_f THEN 'only_series'
            WHEN NOT has_s THEN 'only_feed'
            WHEN series_total IS NULL AND feed_total IS NULL THEN 'both_missing'
            WHEN series_total IS NULL THEN 'series_missing'
            WHEN feed_total IS NULL THEN 'feed_missing'
            WHEN feed_total = series_total THEN 'match'
            WHEN feed_total > series_total THEN 'feed_higher'
            ELSE 'series_higher' END AS status
FROM joined
