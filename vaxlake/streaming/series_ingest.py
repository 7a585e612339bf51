"""Load series documents arriving as new multi-line JSON files, extending bronze and silver.

Two chained streams: raw files to bronze (documents still nested), and bronze to silver
(one row per reading). Each has its own checkpoint, whose file-source log records the
files it has processed, so a restart skips them and misses none; each writes through
the Parquet file sink, which commits a batch only when all its files are written. A
malformed file fails its batch (``FAILFAST``) before anything is committed.

Fields that a later file brings are kept: each run first infers the schema of the new files and
adds what the known schema lacks. Earlier rows read as NULL in such fields. Where the bronze table
is in the catalog, its schema is the known one and only files that came since its latest load
are read for this; files must carry the time of their arrival.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from vaxlake.config import run_timestamp
from vaxlake.operators.flatten import silver_readings
from vaxlake.sources.catalog import register
from vaxlake.sources.schemas import inferred, widened
from vaxlake.streaming.schemas import SERIES_SCHEMA


def files_since(spark: SparkSession, table: str) -> dict[str, str]:
    """A reader option that skips files older than the table's latest load, which has seen them."""
    last = spark.table(table).agg(F.date_format(F.to_utc_timestamp(F.max("ingest_dt"), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss")).first()[0]
    return {"modifiedAfter": last, "timeZone": "UTC"} if last else {}


def run_series_ingest(
    spark: SparkSession,
    source_dir: str,
    bronze_path: str,
    silver_path: str,
    checkpoint_root: str,
    schema: str = SERIES_SCHEMA,
    run_ts: datetime | None = None,
    tables: tuple[str, str] | None = None,
) -> None:
    """Process every file that has arrived in ``source_dir`` through bronze and silver, then stop.

    ``tables`` names the catalog tables, in existing databases, that show both layers.
    """
    ts = F.lit(run_ts or run_timestamp()).cast("timestamp")
    options = {"multiLine": "true", "mode": "FAILFAST"}
    known, new = StructType.fromDDL(schema), {}
    if tables and spark.catalog.tableExists(tables[0]):
        stored = spark.table(tables[0]).schema
        known, new = widened(StructType([f for f in stored.fields if f.name != "ingest_dt"]), known), files_since(spark, tables[0])
    try:
        known = widened(known, inferred(spark, source_dir, **new))
    except AnalysisException as e:
        if not new or e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    raw = spark.readStream.schema(known).options(**options).json(source_dir)
    to_bronze = (
        raw.withColumn("ingest_dt", ts)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/bronze")
        .trigger(availableNow=True)
        .start(bronze_path)
    )
    to_bronze.awaitTermination()
    stored = StructType([*known.fields, StructField("ingest_dt", TimestampType())])
    rows = silver_readings(spark.readStream.schema(stored).parquet(bronze_path)).withColumn("updated_at", ts)
    to_silver = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/silver")
        .trigger(availableNow=True)
        .start(silver_path)
    )
    to_silver.awaitTermination()
    if tables:
        register(spark, tables[0], bronze_path, schema=stored)
        register(spark, tables[1], silver_path, schema=rows.schema)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(silver_path)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(bronze_path)
