WITH {{s_location}}
SELECT location, vaccines, qty_vaccines FROM s_location
