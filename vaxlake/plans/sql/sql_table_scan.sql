WITH {{s_location}}
SELECT location, vaccines, qty_vaccines FROM s_location
ORDER BY qty_vaccines DESC NULLS LAST, location ASC NULLS FIRST, iso_code ASC NULLS FIRST, vaccines ASC NULLS FIRST
LIMIT 10
