"""Reference SQL, in DuckDB's dialect, for the queries whose result SQL can state.

Each ``<name>.sql`` file computes what query ``name`` returns, directly from the
input tables registered as views ``locations``, ``vaccinations`` and
``vaccination_reports``. The tests run each one in DuckDB and compare it with the
Spark job. Two shared fragments are spliced in where a file says ``{{readings}}``
(silver readings: one row per array element, the date parsed strictly) or
``{{s_location}}`` (the silver location rows).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

_STRICT_DATE = (
    "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"
)

READINGS_CTE = f"""readings AS (
  SELECT country, iso_code,
         {_STRICT_DATE.format(x="r.date")} AS date,
         r.total_vaccinations, r.people_vaccinated, r.people_fully_vaccinated, r.total_boosters,
         r.daily_vaccinations_raw, r.daily_vaccinations, r.total_vaccinations_per_hundred,
         r.people_vaccinated_per_hundred, r.daily_vaccinations_per_million
  FROM (SELECT country, iso_code, unnest(data) AS r FROM vaccinations)
)"""

S_LOCATION_CTE = f"""s_location AS (
  SELECT location, iso_code, string_split(vaccines, ',') AS vaccines,
         {_STRICT_DATE.format(x="last_observation_date")} AS last_observation_date,
         source_name, source_website,
         CAST(len(string_split(vaccines, ',')) AS INTEGER) AS qty_vaccines
  FROM locations
)"""


def strict_date(expr: str) -> str:
    return _STRICT_DATE.format(x=expr)


def _expand(text: str) -> str:
    return (
        text.replace("{{readings}}", READINGS_CTE)
        .replace("{{s_location}}", S_LOCATION_CTE)
        .replace("{{strict_date:date}}", strict_date("date"))
        .replace("{{strict_date:last_observation_date}}", strict_date("last_observation_date"))
    )


def reference_sql() -> dict[str, str]:
    """Every reference query, by name, with the shared fragments spliced in."""
    return {p.stem: _expand(p.read_text()) for p in sorted(_HERE.glob("*.sql"))}
