WITH {{readings}}, {{s_location}}
SELECT r.country, r.iso_code, r.date, r.total_vaccinations, l.vaccines, l.qty_vaccines
FROM readings r LEFT JOIN s_location l ON r.iso_code = l.iso_code
