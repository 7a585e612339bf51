"""A small hand-made location file and series document exercising every edge case.

All names, codes and figures are made up for the tests. ``note`` and ``rate`` are
extra columns that check pass-through.
"""

from __future__ import annotations

import json
import os

LOCATIONS_CSV = """location,iso_code,vaccines,last_observation_date,note
Alpha,AAA,"V1, V2, V3",2022-01-31,spaces after commas
Bravo,BBB,V1,2021-02-28,single item
Charlie,CCC,"V1,V1,",2021-02-30,repeated and empty items; impossible date
Dune,DDD,,2021-01-31,null list
Foxtrot,FFF,"V2,V4",2021-01-31,no readings
"""

DOCUMENTS = [
    {"country": "Alpha", "iso_code": "AAA", "data": [
        {"date": "2021-01-10", "total_vaccinations": 100, "rate": 0.5},
        {"date": "2021-01-31", "total_vaccinations": 90},
        {"date": "2021-02-28", "total_vaccinations": 300},
        {"date": "2022-01-31", "total_vaccinations": 3000000000}]},
    {"country": "Bravo", "iso_code": "BBB", "data": [
        {"date": "2021-01-15", "total_vaccinations": 100},
        {"date": "2021-02-28", "total_vaccinations": 500},
        {"date": "2021-03-01"}]},
    {"country": "Charlie", "iso_code": "CCC", "data": [{"date": "2021-02-10", "total_vaccinations": 500}]},
    {"country": "Dune", "iso_code": "DDD", "data": [{"date": "2021-01-31", "total_vaccinations": 50}]},
    {"country": "Echo", "iso_code": "EEE", "data": [{"date": "2021-01-20", "total_vaccinations": 300}]},
    {"country": "Foxtrot", "iso_code": "FFF", "data": []},
    {"country": "Golf", "iso_code": "GGG"},
    {"country": "Everywhere", "iso_code": "OWID_ALL", "data": [{"date": "2021-01-31", "total_vaccinations": 9999}]},
    {"country": "Nowhere", "data": [{"date": "2021-01-31", "total_vaccinations": 8888}]},
]


def write_raw(folder: str) -> tuple[str, str]:
    """Write the location file and the series document; return their paths."""
    os.makedirs(folder, exist_ok=True)
    csv_path = os.path.join(folder, "locations.csv")
    json_path = os.path.join(folder, "vaccinations.json")
    with open(csv_path, "w") as f:
        f.write(LOCATIONS_CSV)
    with open(json_path, "w") as f:
        json.dump(DOCUMENTS, f, indent=2)
    return csv_path, json_path
