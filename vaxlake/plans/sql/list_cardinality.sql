SELECT location, iso_code, CAST(len(string_split(vaccines, ',')) AS INTEGER) AS qty_vaccines FROM locations
