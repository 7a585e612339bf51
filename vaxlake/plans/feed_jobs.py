"""Jobs over the report feed that publish tables: validation and the latest-revision merge."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.config import RunContext
from vaxlake.functions.dates import parse_date
from vaxlake.operators import feed, revisions
from vaxlake.plans.layers import Published, _publish, ensure_layer
from vaxlake.sources.catalog import version_folder, read_table

R_ACCEPTED = "s_report_input"
Q_REPORTS = "q_reports"
S_LATEST = "s_report_latest"
Q_UNKEYED = "q_report_unkeyed"
S_REPORTED = "s_report_readings"
S_HISTORY = "s_report_history"


def quarantine_reports(spark: SparkSession, reports: DataFrame, ctx: RunContext) -> tuple[Published, Published]:
    """Deduplicate and validate the feed; publish usable reports and the rejected ones.

    Rejected reports carry ``report_id``, ``iso_code``, the raw ``date``, ``reported_at``
    and ``reason``; both writes count their rows as they go.
    """
    ensure_layer(spark, ctx, "silver")
    tagged = feed.validate_reports(reports)
    good = tagged.where(F.col("reason").isNull()).select(*feed.REPORT_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select("report_id", "iso_code", "date", "reported_at", "reason")
    return (
        _publish(good, ctx, "silver", R_ACCEPTED, count=True),
        _publish(bad, ctx, "silver", Q_REPORTS, count=True),
    )


def _table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _partitions(spark: SparkSession, name: str) -> set[str]:
    return {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def _listed_once(months: DataFrame) -> Callable[[], list[str]]:
    """Lists the months in the one column of ``months``, which is read on the first call only."""
    return cache(lambda: sorted(r[0] or "unknown" for r in months.distinct().collect()))


def merge_by_month(
    spark: SparkSession,
    name: str,
    path: str,
    incoming: DataFrame,
    months: Callable[[], list[str]],
    month: Column,
    reduce: Callable[[DataFrame], DataFrame] | None,
    cluster: str,
    by_day: bool = False,
) -> str:
    """Merge ``incoming``, whose months ``months`` lists, into table ``name``, partitioned by ``month``, rewriting only the
    months it touches; return the folder written.

    ``month`` is a 'yyyy-MM' expression over the table's columns and ``reduce`` folds the
    old rows of a touched month together with the incoming ones; without it, the incoming rows
    take the old ones' place. The touched months are
    listed first (one row per month, a few dozen at most); only their partitions are read
    (a literal partition filter, pruned at planning), reduced with the incoming rows,
    written to a fresh folder, and re-pointed one by one. A merge that fails before the
    re-pointing leaves the table as it was; ``reduce`` must be idempotent, so one that
    fails while re-pointing is completed by merging the same rows again.

    With ``by_day``, the rows to write must be dealt by day already and are not moved again: a month
    then has a file for each task that holds some of its days, 31 at most.
    """
    month = F.coalesce(month, F.lit("unknown"))
    exists = _table_exists(spark, name)
    rows = incoming
    touched: list[str] = []
    if exists:
        touched = months()
        if reduce:
            current = read_table(spark, name).where(F.col("month").isin(touched)).drop("month")
            rows = reduce(current.unionByName(incoming))
    merged = rows.withColumn("month", month)
    folder = version_folder(path)
    # Rebalance by month: adaptive execution coalesces small months into one task each and
    # splits a month holding many rows over several, so every task writes few month
    # folders and no task writes a hot month alone. Rows are sorted by the cluster key
    # within each file.
    dealt = merged if by_day else merged.hint("rebalance", "month")
    dealt.sortWithinPartitions("month", cluster).write.partitionBy("month").parquet(
        folder
    )
    if not exists:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in merged.schema.fields)
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (month) LOCATION '{folder}'")
        spark.sql(f"MSCK REPAIR TABLE {name}")
        return folder
    have = _partitions(spark, name)
    for m in touched:
        if m in have:
            spark.sql(f"ALTER TABLE {name} PARTITION (month='{m}') SET LOCATION '{folder}/month={m}'")
    new = " ".join(f"PARTITION (month='{m}') LOCATION '{folder}/month={m}'" for m in touched if m not in have)
    if new:
        spark.sql(f"ALTER TABLE {name} ADD {new}")
    spark.catalog.refreshTable(name)
    return folder


def upsert_latest_revisions(spark: SparkSession, batch: DataFrame, ctx: RunContext) -> Published:
    """Merge a batch of reports into the latest-revision table keyed by (iso_code, date).

    New keys are inserted; a key is replaced only by a report with a later
    ``reported_at`` (ties: larger ``report_id``), taken whole. Reports without a code or
    with an invalid date go to the reject table, deduplicated by message.

    Both tables are partitioned by month (the reading's month for revisions, the UTC
    month of publication for rejects) and merged with ``merge_by_month``, so a batch
    costs its own size and the months it reaches, not the size of the tables. Both
    merges are idempotent (a maximum, and a set of messages): applying a batch twice, in
    any order or split, leaves the same tables.
    """
    ensure_layer(spark, ctx, "silver")
    keyed = feed.keyed_reports(batch)
    unkeyed = keyed.where(F.col("iso_code").isNull() | F.col("reading_date").isNull()).select(*feed.REPORT_COLUMNS)
    published_day = F.date_from_unix_date(F.floor(F.unix_seconds("reported_at") / F.lit(86400)).cast("int"))
    merge_by_month(
        spark,
        ctx.layout.table_name("silver", Q_UNKEYED),
        ctx.layout.table_path("silver", Q_UNKEYED),
        feed.dedup_reports(unkeyed),
        _listed_once(unkeyed.select(F.date_format(published_day, "yyyy-MM"))),
        F.date_format(published_day, "yyyy-MM"),
        feed.dedup_reports,
        "report_id",
    )
    name = ctx.layout.table_name("silver", S_LATEST)
    folder = merge_by_month(
        spark,
        name,
        ctx.layout.table_path("silver", S_LATEST),
        feed.latest_revisions(batch),
        _listed_once(keyed.where("iso_code is not null and reading_date is not null").select(F.date_format("reading_date", "yyyy-MM"))),
        F.date_format("date", "yyyy-MM"),
        feed.pick_latest,
        "iso_code",
    )
    return Published(name, folder)


def latest_revision_rows(spark: SparkSession, published: Published) -> DataFrame:
    """The latest-revision table's rows, without its partition column."""
    return read_table(spark, published.name).drop("month")


def unkeyed_report_rows(spark: SparkSession, ctx: RunContext) -> DataFrame:
    """The reports set aside by the merge for lacking a code or a valid date."""
    return read_table(spark, ctx.layout.table_name("silver", Q_UNKEYED)).drop("month")


def record_revisions(spark: SparkSession, batch: DataFrame, ctx: RunContext) -> Published:
    """Add a batch of reports to the history of readings, ``s_report_history``.

    A late report can split a stored version in two, even one that later reports only confirmed, so
    every report is kept in ``s_report_readings`` beside the history. Only the months that the batch
    touches are merged there, and only their versions are worked out again. Loading batches in
    another order or split, or some of them twice, gives the same history; a load that stopped
    partway is completed by loading its batch again.

    For each table, rows are dealt by day once, which serves removing copies, finding versions and writing months.
    """
    ensure_layer(spark, ctx, "silver")
    month = F.date_format("date", "yyyy-MM")
    incoming = revisions.reported_readings(batch)
    months = batch.select(F.date_format(parse_date("date"), "yyyy-MM").alias("month"), "iso_code").where("month is not null and iso_code is not null").select("month")
    touched = _listed_once(months)  # for both tables
    name, path = ctx.layout.table_name("silver", S_REPORTED), ctx.layout.table_path("silver", S_REPORTED)
    merged = merge_by_month(spark, name, path, incoming, touched, month, lambda rows: rows.repartition("date").distinct(), "iso_code", by_day=True)
    readings = spark.read.schema(incoming.schema).parquet(merged)
    name, path = ctx.layout.table_name("silver", S_HISTORY), ctx.layout.table_path("silver", S_HISTORY)
    return Published(name, merge_by_month(spark, name, path, revisions.reading_versions(readings.repartition("date")), touched, month, None, "iso_code", by_day=True))


def revision_history_rows(spark: SparkSession, published: Published) -> DataFrame:
    """The history's rows, without its partition column."""
    return read_table(spark, published.name).drop("month")
