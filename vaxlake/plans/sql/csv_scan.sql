SELECT location, iso_code, vaccines, last_observation_date, source_name, source_website FROM locations
