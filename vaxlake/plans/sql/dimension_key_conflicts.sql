SELECT iso_code, count(*) AS rows,
       count(DISTINCT vaccines) + max(CASE WHEN vaccines IS NULL THEN 1 ELSE 0 END) AS distinct_lists,
       count(DISTINCT vaccines) + max(CASE WHEN vaccines IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
FROM locations WHERE iso_code IS NOT NULL
GROUP BY iso_code HAVING count(*) > 1
