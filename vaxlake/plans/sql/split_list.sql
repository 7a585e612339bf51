SELECT location, iso_code, string_split(vaccines, ',') AS vaccines FROM locations
