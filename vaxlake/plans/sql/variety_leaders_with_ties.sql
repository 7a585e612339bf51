WITH {{s_location}}
SELECT location, vaccines, qty_vaccines FROM s_location
WHERE qty_vaccines = (SELECT max(qty_vaccines) FROM s_location)
