WITH {{s_location}}
SELECT location, iso_code, vaccines, qty_vaccines FROM s_location
ORDER BY location ASC NULLS FIRST, iso_code ASC NULLS FIRST, vaccines ASC NULLS FIRST
LIMIT 5
