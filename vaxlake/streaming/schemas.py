"""Schemas for streaming sources, which cannot infer them while files keep arriving."""

REPORT_SCHEMA = (
    "report_id bigint, iso_code string, country string, date string, total_vaccinations bigint, "
    "people_vaccinated bigint, people_fully_vaccinated bigint, total_boosters bigint, "
    "daily_vaccinations_raw bigint, daily_vaccinations bigint, source string, reported_at timestamp"
)

READING_SCHEMA = (
    "date string, total_vaccinations bigint, people_vaccinated bigint, people_fully_vaccinated bigint, "
    "total_boosters bigint, daily_vaccinations_raw bigint, daily_vaccinations bigint, "
    "total_vaccinations_per_hundred double, people_vaccinated_per_hundred double, "
    "daily_vaccinations_per_million double"
)

SERIES_SCHEMA = f"country string, iso_code string, data array<struct<{READING_SCHEMA}>>"
