"""Stream the latest reported total per location and day, finalised by a watermark.

The event time is the reading's date (midnight UTC). Once the watermark (the latest
reading date seen, minus ``delay``) passes a day, that day's row is emitted once, in
append mode, and its state is dropped; reports arriving later for that day are
behind the watermark and ignored. The delay trades completeness for latency; the
late-report profile shows how late each location's reports arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaxlake.config import TOTAL
from vaxlake.functions.dates import epoch_seconds, parse_date, utc_midnight_seconds
from vaxlake.streaming.report_ingest import report_stream

DAILY_SCHEMA = (
    "iso_code string, date date, total_vaccinations bigint, report_id bigint, reported_at timestamp, reports bigint"
)


def _timed(reports: DataFrame) -> DataFrame:
    """Reports with a code and a valid date, their event time, and whether they came before it.

    A report published before its own date names a date that can't be right. Left in, one
    such date far ahead would move the watermark past every location's open days.
    """
    keyed = reports.withColumn("_date", parse_date("date")).where(
        F.col("iso_code").isNotNull() & F.col("_date").isNotNull()
    )
    start = utc_midnight_seconds("_date")
    early = F.coalesce(epoch_seconds("reported_at") < start, F.lit(True))
    return keyed.withColumn("event_time", F.timestamp_seconds(start)).withColumn("_early", early)


def published_early(reports: DataFrame) -> DataFrame:
    """The reports that the stream sets aside: published before their date, or at no known time."""
    return _timed(reports).where("_early").select(*reports.columns)


def daily_latest(reports: DataFrame, delay: str = "7 days") -> DataFrame:
    """The latest total of each location and day, and how many different ``reports`` named it.

    Copies of a report can't change what is latest; to count them once, an open day keeps the ids of its
    reports. So the stream's state has one entry for each open day of a location, none for each report.
    """
    order = F.struct("reported_at", "report_id")
    return (
        _timed(reports)
        .where("not _early")
        .withWatermark("event_time", delay)
        .groupBy("iso_code", "event_time", "_date")
        .agg(
            F.max_by(TOTAL, order).alias(TOTAL),
            F.max_by("report_id", order).alias("report_id"),
            F.max("reported_at").alias("reported_at"),
            F.size(F.collect_set(F.struct("report_id"))).cast("long").alias("reports"),
        )
        .select("iso_code", F.col("_date").alias("date"), TOTAL, "report_id", "reported_at", "reports")
    )


def start_daily_latest(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint: str,
    delay: str = "7 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    quarantine_path: str | None = None,
) -> StreamingQuery:
    """Start the stream; with ``quarantine_path`` a second one writes the reports set aside there."""
    rows = daily_latest(report_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger), delay)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if quarantine_path:
        aside = published_early(report_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
        aside = aside.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}-quarantine")
        aside = aside.trigger(availableNow=True) if available_now else aside.trigger(processingTime="1 minute")
        started = aside.start(quarantine_path)
        if available_now:
            started.awaitTermination()
    return writer.start(out_path)


def read_daily_latest(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(out_path)
