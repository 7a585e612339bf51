WITH {{readings}}
SELECT DISTINCT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month FROM readings
