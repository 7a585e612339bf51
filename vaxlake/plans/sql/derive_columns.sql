WITH {{s_location}}
SELECT location, iso_code, vaccines, last_observation_date, source_name, source_website, qty_vaccines FROM s_location
