WITH {{readings}},
counted AS (
  SELECT r.iso_code, r.date, r.people_fully_vaccinated AS people, p.population
  FROM readings r JOIN populations p USING (iso_code)
  WHERE NOT starts_with(r.iso_code, 'OWID') AND r.date IS NOT NULL AND r.people_fully_vaccinated IS NOT NULL AND p.population > 0
)
SELECT iso_code, share, min(date) FILTER (WHERE people::HUGEINT * 100 >= population::HUGEINT * share) AS reached_on
FROM counted, (VALUES (10), (40), (70)) AS shares(share)
GROUP BY iso_code, share
