SELECT 'locations' AS source, count(*) AS rows FROM locations
UNION ALL
SELECT 'vaccinations', count(*) FROM vaccinations
