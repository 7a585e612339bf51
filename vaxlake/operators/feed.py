"""Operators over the flat feed of reading reports.

The feed is skewed: one location can send a large share of all reports (intraday
running totals). Everything here is a hash aggregation, which combines partially
on the map side, so a hot code costs one partial row per task, never one task for
the whole code. No window is partitioned by code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.functions.dates import epoch_seconds, parse_date, utc_midnight_seconds
from vaxlake.operators.revisions import MEASURES

REPORT_COLUMNS = (
    "report_id",
    "iso_code",
    "country",
    "date",
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_boosters",
    "daily_vaccinations_raw",
    "daily_vaccinations",
    "source",
    "reported_at",
)


def dedup_reports(reports: DataFrame, copies_identical: bool = True) -> DataFrame:
    """One row per ``report_id``.

    A redelivered message is an exact copy of the first delivery, so removing duplicate
    rows leaves one row per id; that is a plain hash aggregation over the row, combined
    partially on the map side. With ``copies_identical=False`` one arbitrary row per id
    is kept instead (a sort-based aggregation, since it carries string columns along).
    """
    return reports.distinct() if copies_identical else reports.dropDuplicates(["report_id"])


def keyed_reports(reports: DataFrame) -> DataFrame:
    """Reports with their reading date parsed as ``reading_date`` (NULL when invalid)."""
    return reports.withColumn("reading_date", parse_date("date"))


def delay_hours(reading_date: str = "reading_date", reported_at: str = "reported_at"):
    """Whole hours, rounded down, from midnight UTC of the reading date to publication."""
    return F.floor((epoch_seconds(reported_at) - utc_midnight_seconds(reading_date)) / F.lit(3600)).cast("bigint")


def validate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicated reports with ``reason``: the first problem found, or NULL when usable.

    ``missing_code``: no iso_code; ``bad_date``: date not a valid yyyy-MM-dd date;
    ``published_before_date``: reported_at earlier than midnight UTC starting that date.
    """
    keyed = keyed_reports(dedup_reports(reports))
    reason = (
        F.when(F.col("iso_code").isNull(), F.lit("missing_code"))
        .when(F.col("reading_date").isNull(), F.lit("bad_date"))
        .when(epoch_seconds("reported_at") < utc_midnight_seconds("reading_date"), F.lit("published_before_date"))
    )
    return keyed.withColumn("reason", reason)


def late_report_profile(reports: DataFrame, late_days: int = 7) -> DataFrame:
    """Per code: reports, late reports (delay above ``late_days`` days), early reports
    (published before their date) and the greatest delay in hours."""
    # Copies share every column, so filtering first and deduplicating the three columns
    # the profile needs gives the same reports as deduplicating whole rows first.
    keyed = keyed_reports(reports).where(F.col("iso_code").isNotNull() & F.col("reading_date").isNotNull())
    return (
        keyed.select("report_id", "iso_code", delay_hours().alias("_delay"))
        .distinct()
        .groupBy("iso_code")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count(F.when(F.col("_delay") > F.lit(late_days * 24), 1)).alias("late_reports"),
            F.count(F.when(F.col("_delay") < 0, 1)).alias("early_reports"),
            F.max("_delay").alias("max_delay_hours"),
        )
    )


def report_volume(reports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes sending the most distinct reports, with their share of all reports.

    The total is a scalar subquery over the same per-code counts (NULL codes included), so the
    feed is deduplicated once: the NULL code is dropped only after the cut to ``k + 1`` codes.
    """
    per_code = reports.select("report_id", "iso_code").distinct().groupBy("iso_code").agg(
        F.count(F.lit(1)).alias("reports")
    )
    total = per_code.agg(F.sum("reports"))
    return (
        per_code.orderBy(F.col("reports").desc(), F.col("iso_code").asc())
        .limit(k + 1)
        .where(F.col("iso_code").isNotNull())
        .limit(k)
        .withColumn("share", F.col("reports") / total.scalar())
    )


LATEST_COLUMNS = (
    "iso_code",
    "date",
    "country",
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_boosters",
    "daily_vaccinations_raw",
    "daily_vaccinations",
    "source",
    "report_id",
    "reported_at",
)


def pick_latest(rows: DataFrame, columns: tuple[str, ...] = LATEST_COLUMNS[2:]) -> DataFrame:
    """One row per (iso_code, date): the row with the latest ``reported_at``, ties broken by
    the larger ``report_id``, taken whole (its NULLs included) for ``columns``.

    ``max_by`` over a (reported_at, report_id) ordering is a sort-based aggregation, partial
    per task, so a code reporting many times a day is reduced before the shuffle. Only
    ``columns`` travel in the aggregated payload, so a caller needing two of them reads
    and shuffles two.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    best = rows.groupBy("iso_code", "date").agg(F.max_by(payload, F.struct("reported_at", "report_id")).alias("_r"))
    return best.select("iso_code", "date", *[F.col(f"_r.{c}").alias(c) for c in columns])


def latest_revisions(reports: DataFrame, columns: tuple[str, ...] = LATEST_COLUMNS[2:]) -> DataFrame:
    """The latest revision of every (iso_code, reading date) reported in ``reports``.

    Reports without a code or with an invalid date have no key and are left out.
    """
    keyed = reports.withColumn("date", parse_date("date")).where(
        F.col("iso_code").isNotNull() & F.col("date").isNotNull()
    )
    return pick_latest(keyed, columns)


def documents_from_reports(latest: DataFrame) -> DataFrame:
    """The latest revisions as series documents: one per code, its readings in order of date.

    ``country`` is the spelling that most of the code's rows carry, the first in code-point order
    among equals. A document holds at most one reading per calendar day.
    """
    spelt = latest.groupBy("iso_code", "country").agg(F.count(F.lit(1)).alias("n")).groupBy("iso_code")
    names = spelt.agg(F.min(F.struct((-F.col("n")).alias("less"), "country"))["country"].alias("country"))
    reading = F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"), *MEASURES)
    series = latest.groupBy("iso_code").agg(F.array_sort(F.collect_list(reading)).alias("data"))
    return series.join(names, "iso_code").select("country", "iso_code", "data")
