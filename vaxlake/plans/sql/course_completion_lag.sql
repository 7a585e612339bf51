WITH {{readings}},
daily AS (
  SELECT iso_code, date, max(people_vaccinated) AS first_doses, max(people_fully_vaccinated) AS complete
  FROM readings WHERE date IS NOT NULL AND iso_code IS NOT NULL AND NOT starts_with(iso_code, 'OWID')
  GROUP BY ALL
),
heights AS (
  SELECT *, max(complete) OVER (PARTITION BY iso_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM daily
)
SELECT h.iso_code, h.date, h.complete AS people_fully_vaccinated, min(d.date) AS first_doses_on,
       CAST(h.date - min(d.date) AS INTEGER) AS lag_days
FROM heights h LEFT JOIN daily d ON d.iso_code = h.iso_code AND d.first_doses >= h.complete
WHERE h.complete > 0 AND h.complete > coalesce(h.before, 0)
GROUP BY h.iso_code, h.date, h.complete
