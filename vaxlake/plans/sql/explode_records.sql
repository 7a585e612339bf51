WITH elements AS (
  SELECT country, iso_code, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS pos, unnest(data) AS r
  FROM vaccinations
)
SELECT country, iso_code, pos, r.date, r.total_vaccinations, r.people_vaccinated, r.people_fully_vaccinated,
       r.total_boosters, r.daily_vaccinations_raw, r.daily_vaccinations, r.total_vaccinations_per_hundred,
       r.people_vaccinated_per_hundred, r.daily_vaccinations_per_million
FROM elements
