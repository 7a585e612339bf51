"""Versions of reported readings: which measures were the latest, from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxlake.functions.dates import parse_date

MEASURES = (
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_boosters",
    "daily_vaccinations_raw",
    "daily_vaccinations",
)


def reported_readings(reports: DataFrame) -> DataFrame:
    """The different reports that name a reading, with only what tells its versions apart, dealt by day."""
    dated = reports.withColumn("date", parse_date("date")).where("iso_code is not null and date is not null")
    return dated.select("iso_code", "date", "report_id", "reported_at", *MEASURES).repartition("date").distinct()


def reading_versions(readings: DataFrame) -> DataFrame:
    """One row per version of each (iso_code, date), numbered from 1, from ``valid_from`` until ``valid_to``.

    A version starts with each report whose measures differ from those of the report before it, so
    values that return after a change start a new one. The last version has no end. Reports go by
    ``reported_at``, then ``report_id``. Both windows share one sort; a group is one reading's reports.
    Readings that are dealt by ``date`` stay where they are.
    """
    key = Window.partitionBy("iso_code", "date")
    now = F.struct(*MEASURES)
    order = key.orderBy("reported_at", "report_id")
    starts = readings.withColumn("_before", F.lag(now).over(order)).where(~F.col("_before").eqNullSafe(now))
    return starts.select(
        "iso_code",
        "date",
        F.row_number().over(order).alias("version"),
        *MEASURES,
        F.col("reported_at").alias("valid_from"),
        F.lead("reported_at").over(order).alias("valid_to"),
    )
