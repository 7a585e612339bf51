"""Stream the report feed into a bronze table, dropping redelivered messages.

Copies of a message share its ``report_id`` and may arrive at any time, so every id
ever ingested has to be remembered. Two ways are offered:

* ``dedup="state"``: Spark's streaming ``dropDuplicates`` keeps every id in the state
  store (partitioned by id over the shuffle partitions; use the RocksDB provider for
  large feeds) and the Parquet file sink commits each batch exactly once.
* ``dedup="table"`` (the default): the bronze table itself is the memory. It is
  partitioned by ``report_id`` range; each micro-batch removes its own copies, then
  anti-joins only the id ranges it touches (partition pruning, one column read), there
  only ids between its own first and last, and appends the rest. Ids grow with arrival,
  so a batch mostly touches the newest range, and a late copy costs one old range, not
  the whole table. Each batch writes to
  partitions keyed by its batch id with dynamic overwrite and ignores its own earlier
  attempt in the anti-join, so a batch replayed after a failure writes the same rows
  again instead of twice. Given a catalog ``table``, bronze is registered with its
  partitions, and the lookup prunes partitions in the catalog instead of listing every
  folder of the bronze path on each batch.

Either way the stream's checkpoint records which files were processed, so a restart
neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaxlake.streaming.schemas import REPORT_SCHEMA


def report_stream(spark: SparkSession, source_dir: str, schema: str = REPORT_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


ID_RANGE = 10_000_000


_BRONZE_PARTITIONED = f"{REPORT_SCHEMA}, id_range bigint, batch bigint"


def _register_table(spark: SparkSession, table: str, bronze_path: str) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_BRONZE_PARTITIONED}) USING parquet "
        f"PARTITIONED BY (id_range, batch) LOCATION '{bronze_path}'"
    )


def _append_new_reports(bronze_path: str, id_range: int, table: str | None = None):
    """The ``foreachBatch`` sink of the table-backed deduplication.

    With ``table``, bronze is also a catalog table whose partitions the sink registers;
    the lookup of ids already stored then reads only the touched id ranges through the
    catalog, instead of listing every partition folder under ``bronze_path``.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        in_range = F.floor(F.col("report_id") / F.lit(id_range)).cast("bigint").alias("id_range")
        fresh = batch.distinct().select("*", in_range)
        # The id ranges this batch reaches, with its first and last id in each: bounded by the batch, usually one or two.
        reached = batch.groupBy(in_range).agg(F.min("report_id"), F.max("report_id")).collect()
        touched = sorted(r[0] for r in reached)
        if table:
            _register_table(spark, table, bronze_path)
            stored = spark.table(table)
        else:
            try:
                stored = spark.read.parquet(bronze_path)
            except AnalysisException:  # nothing ingested yet
                stored = None
        if stored is not None and touched:
            # Ids outside the batch's own can't be copies; files and row groups that hold only such ids are skipped.
            near = F.col("report_id").between(min(r[1] for r in reached), max(r[2] for r in reached))
            seen = stored.where(F.col("id_range").isin(touched) & (F.col("batch") != F.lit(batch_id)) & near).select(
                "id_range", "report_id"
            )
            fresh = fresh.join(seen, ["id_range", "report_id"], "left_anti")
        filled = Observation()
        (
            fresh.withColumn("batch", F.lit(batch_id).cast("bigint"))
            .observe(filled, F.collect_set(F.struct("id_range")).alias("ranges"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("id_range", "batch")
            .parquet(bronze_path)
        )
        if table:
            for (r,) in filled.get["ranges"]:
                spark.sql(
                    f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (id_range={r}, batch={batch_id}) "
                    f"LOCATION '{bronze_path}/id_range={r}/batch={batch_id}'"
                )
            spark.catalog.refreshTable(table)

    return run


def start_report_ingest(
    spark: SparkSession,
    source_dir: str,
    bronze_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    dedup: str = "table",
    id_range: int = ID_RANGE,
    table: str | None = None,
) -> StreamingQuery:
    """Start ingesting every report file in ``source_dir`` into ``bronze_path``.

    With ``available_now`` the query processes what has arrived and stops; otherwise it
    keeps running. Malformed values are kept as they are: this job does not validate.
    """
    reports = report_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    if dedup == "table":
        writer = reports.writeStream.foreachBatch(_append_new_reports(bronze_path, id_range, table)).option(
            "checkpointLocation", checkpoint
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
    if dedup != "state":
        raise ValueError(f"unknown dedup mode {dedup!r}")
    deduped = reports.dropDuplicates(["report_id"])
    writer = deduped.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(bronze_path)


def read_bronze_reports(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The committed bronze report rows, in the feed's columns (either dedup mode)."""
    rows = spark.read.parquet(bronze_path)
    return rows.select(*[c.split()[0] for c in REPORT_SCHEMA.split(", ")])
