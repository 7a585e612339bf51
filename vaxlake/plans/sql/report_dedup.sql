SELECT DISTINCT report_id, iso_code, country, date, total_vaccinations, people_vaccinated, people_fully_vaccinated,
       total_boosters, daily_vaccinations_raw, daily_vaccinations, source, reported_at
FROM vaccination_reports
