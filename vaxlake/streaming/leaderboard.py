"""Keep the monthly leaderboard current from the report feed read as a stream.

A streaming aggregation keeps, per (country, year, month), the greatest total seen in
its state store; each trigger emits only the groups that changed (update mode), and
``foreachBatch`` appends those changes, tagged with the batch id, to a changes table
partitioned by batch. The greatest total is idempotent, so a batch replayed after a
failure changes nothing. No watermark is set: a late report still raises its month,
and state is one row per country and month.

``compact_changes`` folds the changes into a snapshot (one row per group) tagged with
the last batch it covers; the leaderboard then reads the newest snapshot plus only
the batches after it (partition pruning), so a read costs the number of groups plus
the recent changes, however long the stream has run. Superseded snapshots and batch
folders are left for the storage owner to expire.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaxlake.config import ROLLUP_PREFIX, TOP_N, TOTAL
from vaxlake.functions.dates import parse_date
from vaxlake.functions.predicates import eligible
from vaxlake.operators.ranking import top_n_per_group
from vaxlake.streaming.report_ingest import report_stream

UPDATES_SCHEMA = "country string, year int, month int, total_vaccinations bigint"


def start_monthly_leaderboard(
    spark: SparkSession,
    source_dir: str,
    updates_path: str,
    checkpoint: str,
    prefix: str = ROLLUP_PREFIX,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    snapshots_path: str | None = None,
    compact_every: int = 100,
) -> StreamingQuery:
    """Start the leaderboard stream; with ``snapshots_path``, every ``compact_every``-th
    batch also folds the changes so far into a snapshot (see ``compact_changes``)."""
    reports = report_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    d = parse_date("date")
    monthly = (
        reports.where(eligible("iso_code", TOTAL, prefix))
        .groupBy("country", F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.max(TOTAL).alias(TOTAL))
    )

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy("batch").parquet(
            updates_path
        )
        if snapshots_path and batch_id % compact_every == compact_every - 1:
            compact_changes(batch.sparkSession, updates_path, snapshots_path)

    writer = monthly.writeStream.outputMode("update").foreachBatch(append_changes).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _changes(spark: SparkSession, updates_path: str) -> DataFrame:
    return spark.read.schema(f"{UPDATES_SCHEMA}, batch bigint").parquet(updates_path)


def _snapshot_upto(spark: SparkSession, snapshots_path: str | None) -> int | None:
    if not snapshots_path:
        return None
    try:
        return spark.read.parquet(snapshots_path).agg(F.max("upto")).first()[0]
    except AnalysisException:  # no snapshot yet
        return None


def _best_so_far(
    spark: SparkSession, updates_path: str, snapshots_path: str | None, through: int | None = None
) -> DataFrame:
    """One row per group: the greatest total over the newest snapshot and the batches after
    it (up to batch ``through`` when given)."""
    changes = _changes(spark, updates_path)
    if through is not None:
        changes = changes.where(F.col("batch") <= through)
    upto = _snapshot_upto(spark, snapshots_path)
    rows = changes.drop("batch")
    if upto is not None:
        snap = spark.read.schema(f"{UPDATES_SCHEMA}, upto bigint").parquet(snapshots_path)
        rows = snap.where(F.col("upto") == upto).drop("upto").unionByName(
            changes.where(F.col("batch") > upto).drop("batch")
        )
    return rows.groupBy("country", "year", "month").agg(F.max(TOTAL).alias(TOTAL))


def compact_changes(spark: SparkSession, updates_path: str, snapshots_path: str) -> int | None:
    """Write a snapshot covering every batch committed so far; return the last batch it covers.

    A trigger that commits while this runs is not folded in and stays for the next
    compaction. Safe to run beside the stream and to repeat.
    """
    last = _changes(spark, updates_path).agg(F.max("batch")).first()[0]
    if last is None or last == _snapshot_upto(spark, snapshots_path):
        return last
    best = _best_so_far(spark, updates_path, snapshots_path, through=last)
    best.withColumn("upto", F.lit(last).cast("bigint")).write.mode("append").partitionBy("upto").parquet(
        snapshots_path
    )
    return last


def current_leaderboard(
    spark: SparkSession, updates_path: str, n: int = TOP_N, snapshots_path: str | None = None
) -> DataFrame:
    """The leaderboard as of the last committed trigger."""
    best = _best_so_far(spark, updates_path, snapshots_path)
    ranked = top_n_per_group(best, ["year", "month"], [F.col(TOTAL).desc(), F.col("country").asc()], n, "rank_vaccination")
    return ranked.select("year", "month", "country", TOTAL, "rank_vaccination").orderBy(
        F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(), "rank_vaccination"
    )
