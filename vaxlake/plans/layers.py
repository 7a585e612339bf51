"""Layer jobs: raw files to bronze, bronze to silver, silver to gold.

Every job publishes a whole table (rows and schema replaced; see
``vaxlake.sources.catalog.publish_table``) into its layer's database and stamps its
rows with the run's single timestamp: ``ingest_dt`` in bronze, ``updated_at`` in
silver and gold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaxlake.config import TOTAL, Layout, RunContext
from vaxlake.functions.dates import parse_date
from vaxlake.functions.lists import list_size, split_list
from vaxlake.functions.stamps import stamp
from vaxlake.operators.flatten import document_columns, explode_records, ordered, silver_readings, spread
from vaxlake.operators.quality import (
    SchemaProblems,
    accepted_readings,
    rejected_readings,
    series_schema_problems,
    tag_readings,
)
from vaxlake.operators.coverage import LEVELS, country_months
from vaxlake.operators.feed import latest_revisions
from vaxlake.plans.leaderboards import yearly_leaderboard
from vaxlake.sources.catalog import create_database, publish_table, read_table, register, table_folder, table_versions
from vaxlake.sources.files import read_delimited, read_json_documents
from vaxlake.sources.schemas import inferred, typed_like, widened
from vaxlake.streaming.schemas import SERIES_SCHEMA

B_LOCATION = "b_location"
B_VACCINATIONS = "b_vaccinations"
S_LOCATION = "s_location"
S_VACCINATIONS = "s_vaccinations"
S_COMPLETE = "s_readings_complete"
G_VACCINATIONS = "g_vaccinations"
G_COUNTRY_MONTH = "g_country_month"

# What every series has, even if a delivery holds nothing but NULL there.
REQUIRED_SERIES = "country string, iso_code string, data array<struct<date string, total_vaccinations bigint>>"


@dataclass
class Published:
    """What a layer job published: the table's name, its files, and rows read or written."""

    name: str
    folder: str
    rows: int | None = None

    def table(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.name)


def ensure_layer(spark: SparkSession, ctx: RunContext, layer: str) -> None:
    create_database(spark, ctx.layout.database(layer), ctx.layout.folder(layer))


def _publish(df: DataFrame, ctx: RunContext, layer: str, table: str, count: bool = False) -> Published:
    """Publish ``df``; with ``count``, count its rows during the same write job."""
    rows = None
    if count:
        obs = Observation(f"{table}_rows")
        df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    folder = publish_table(df, ctx.layout.table_name(layer, table), ctx.layout.table_path(layer, table), run=ctx.run_ts.isoformat())
    if count:
        rows = int(obs.get["rows"])
    return Published(ctx.layout.table_name(layer, table), folder, rows)


# ---------------------------------------------------------------- bronze

def bronze_dimension(spark: SparkSession, source: DataFrame, ctx: RunContext) -> Published:
    """Publish location rows unchanged as ``b_location``, stamped with ``ingest_dt``.

    ``rows`` is the number of rows read, counted while writing (one pass over the file).
    """
    ensure_layer(spark, ctx, "bronze")
    return _publish(stamp(source, "ingest_dt", ctx.run_ts), ctx, "bronze", B_LOCATION, count=True)


def bronze_dimension_from_csv(spark: SparkSession, csv_path: str, ctx: RunContext, sep: str = ",") -> Published:
    """Load the raw location file (every column a string, as written) into bronze."""
    return bronze_dimension(spark, read_delimited(spark, csv_path, sep=sep), ctx)


def bronze_series(spark: SparkSession, docs: DataFrame, ctx: RunContext) -> Published:
    """Publish series documents, still nested, as ``b_vaccinations``, stamped with ``ingest_dt``."""
    ensure_layer(spark, ctx, "bronze")
    cols = document_columns(docs, "data")
    head = [c for c in cols if c in ("country", "iso_code")]
    ordered_docs = spread(docs).select(*head, "data", *[c for c in cols if c not in head])
    return _publish(stamp(ordered_docs, "ingest_dt", ctx.run_ts), ctx, "bronze", B_VACCINATIONS, count=True)


def bronze_series_from_json(
    spark: SparkSession, json_path: str, ctx: RunContext, schema=None, **read_options
) -> Published:
    """Load raw JSON series documents into bronze; malformed JSON fails the job.

    ``read_options`` go to ``read_json_documents`` (``multi_line=False`` for JSON Lines,
    ``sampling_ratio`` to infer the schema from part of the files).
    """
    return bronze_series(spark, read_json_documents(spark, json_path, schema=schema, **read_options), ctx)


def documents_flat(docs: DataFrame) -> DataFrame:
    """Nested documents listed flat: one row per element, or one row with ``pos`` NULL for
    a NULL or empty array; ``readings`` is the array's length (NULL for a NULL array)."""
    counted = docs.withColumn("readings", F.array_size("data"))
    flat = explode_records(counted, "data", with_pos=True, outer=True, drop=())
    head = ["country", "iso_code", "readings", "pos"]
    return flat.select(*head, *[c for c in flat.columns if c not in head])


# ---------------------------------------------------------------- silver

def silver_location_rows(bronze: DataFrame) -> DataFrame:
    """Type bronze location rows: split and count the vaccine list, parse the date.

    The list is cut at every comma with blanks, empty items and repeats kept; its length
    is NULL for a NULL list. An invalid date becomes NULL. ``ingest_dt`` is dropped.
    """
    return (
        bronze.withColumn("vaccines", split_list("vaccines"))
        .withColumn("last_observation_date", parse_date("last_observation_date"))
        .drop("ingest_dt")
        .withColumn("qty_vaccines", list_size("vaccines"))
    )


def silver_dimension(spark: SparkSession, ctx: RunContext, bronze: DataFrame | None = None) -> Published:
    """``b_location`` to ``s_location``, restamped with ``updated_at``."""
    ensure_layer(spark, ctx, "silver")
    src = bronze if bronze is not None else read_table(spark, ctx.layout.table_name("bronze", B_LOCATION))
    return _publish(stamp(silver_location_rows(src), "updated_at", ctx.run_ts), ctx, "silver", S_LOCATION)


def silver_series_rows(bronze: DataFrame, check: bool = True) -> DataFrame:
    """Flatten bronze documents into silver readings (see ``silver_readings``).

    With ``check``, the series schema is validated first and any problem stops the job.
    """
    if check:
        problems = series_schema_problems(bronze.schema)
        if problems:
            raise SchemaProblems(problems)
    return silver_readings(bronze)


def silver_series(spark: SparkSession, ctx: RunContext, bronze: DataFrame | None = None) -> Published:
    """``b_vaccinations`` (or the given bronze rows) to ``s_vaccinations``, restamped with
    ``updated_at``. The published bronze table is spread over all cores before the
    explode when it is stored in fewer splits than there are cores."""
    ensure_layer(spark, ctx, "silver")
    if bronze is None:
        bronze = spread(read_table(spark, ctx.layout.table_name("bronze", B_VACCINATIONS)))
    return _publish(stamp(silver_series_rows(bronze), "updated_at", ctx.run_ts), ctx, "silver", S_VACCINATIONS)


# ---------------------------------------------------------------- series that come in several deliveries

def _append(spark: SparkSession, df: DataFrame, ctx: RunContext, layer: str, table: str, stamped: str) -> Published:
    """Add rows to a published table, which gains the columns and nested fields that it lacks.

    Rows of this run, told by their stamp, are not added twice.
    """
    name = ctx.layout.table_name(layer, table)
    if not spark.catalog.tableExists(name):
        return _publish(df, ctx, layer, table)
    folder, known = table_folder(spark, name), read_table(spark, name)
    if not known.where(F.col(stamped) == F.lit(ctx.run_ts)).limit(1).count():
        df.write.mode("append").parquet(folder)
        schema = widened(known.schema, df.schema)
        schema = StructType([schema[c] for c in ordered(schema.names, df.columns)])
        if schema != known.schema:
            register(spark, name, folder, schema=schema)
        spark.catalog.refreshTable(name)
    return Published(name, folder)


def append_series_from_json(spark: SparkSession, json_path: str, ctx: RunContext) -> Published:
    """Load one more delivery of series documents into ``b_vaccinations`` and ``s_vaccinations``.

    Only the delivery is read. A reading field that the tables lack becomes a field of both, NULL in
    earlier rows; one that the delivery lacks is NULL in its rows. Fields keep the types they had
    first, and documented ones have their documented types. A load that stopped between the
    tables is completed by running it again with the same ``ctx``.
    """
    ensure_layer(spark, ctx, "bronze")
    ensure_layer(spark, ctx, "silver")
    name = ctx.layout.table_name("bronze", B_VACCINATIONS)
    schema = widened(typed_like(inferred(spark, json_path), StructType.fromDDL(SERIES_SCHEMA)), StructType.fromDDL(REQUIRED_SERIES))
    if spark.catalog.tableExists(name):
        schema = widened(read_table(spark, name).drop("ingest_dt").schema, schema)
    docs = read_json_documents(spark, json_path, schema=schema)
    docs = docs.select(*document_columns(docs, "data"), "data")
    _append(spark, stamp(docs, "ingest_dt", ctx.run_ts), ctx, "bronze", B_VACCINATIONS, "ingest_dt")
    loaded = read_table(spark, name).where(F.col("ingest_dt") == F.lit(ctx.run_ts))
    return _append(spark, stamp(silver_series_rows(spread(loaded)), "updated_at", ctx.run_ts), ctx, "silver", S_VACCINATIONS, "updated_at")


# ---------------------------------------------------------------- both sources together

def complete_readings(spark: SparkSession, readings: DataFrame, reports: DataFrame, ctx: RunContext) -> DataFrame:
    """Publish one row per code and date found in the series or the report feed as ``s_readings_complete``; read it back.

    Each measure is the series' greatest for that day, else the feed's latest; ``total_from`` says which
    gave the total. Both sides are reduced to one row per code and day before they are joined.
    """
    ensure_layer(spark, ctx, "silver")
    dated = readings.where("iso_code is not null and date is not null")
    series = dated.groupBy("iso_code", "date").agg(F.struct(F.min("country").alias("country"), *[F.max(c).alias(c) for c in LEVELS]).alias("s"))
    columns = ("country", *LEVELS)
    feed = latest_revisions(reports, columns).select("iso_code", "date", F.struct(*columns).alias("f"))
    source = F.when(F.col(f"s.{TOTAL}").isNotNull(), "series").when(F.col(f"f.{TOTAL}").isNotNull(), "feed")
    both = series.join(feed, ["iso_code", "date"], "full_outer").select(
        "iso_code", "date", *[F.coalesce(f"s.{c}", f"f.{c}").alias(c) for c in columns], source.alias("total_from")
    )
    return _publish(both, ctx, "silver", S_COMPLETE).table(spark)


# ---------------------------------------------------------------- gold

def country_month_gold(spark: SparkSession, readings: DataFrame, ctx: RunContext) -> DataFrame:
    """Publish each country's monthly levels, doses and reporting days as ``g_country_month``; read it back."""
    ensure_layer(spark, ctx, "gold")
    return _publish(country_months(readings, ctx.rollup_prefix), ctx, "gold", G_COUNTRY_MONTH).table(spark)


def gold_rows(s_vaccinations: DataFrame, s_location: DataFrame, ctx: RunContext) -> DataFrame:
    board = yearly_leaderboard(s_vaccinations, s_location, ctx.rollup_prefix, ctx.top_n)
    return stamp(board, "updated_at", ctx.run_ts)


def gold_published(spark: SparkSession, ctx: RunContext) -> DataFrame:
    """Build the yearly leaderboard from both silver tables, publish ``g_vaccinations``, read it back."""
    ensure_layer(spark, ctx, "gold")
    s_vac = read_table(spark, ctx.layout.table_name("silver", S_VACCINATIONS)).drop("updated_at")
    s_loc = read_table(spark, ctx.layout.table_name("silver", S_LOCATION)).drop("updated_at")
    pub = _publish(gold_rows(s_vac, s_loc, ctx), ctx, "gold", G_VACCINATIONS)
    return pub.table(spark)


# ---------------------------------------------------------------- the whole refresh

def full_refresh(
    spark: SparkSession, csv_path: str, json_path: str, ctx: RunContext, schema=None, **read_options
) -> DataFrame:
    """Rebuild all five tables in order from the two raw files; return the gold rows.

    Each step reads what the previous one published. Every table is replaced whole, so
    a run that stopped partway is repaired by running again from the start. All stamps
    carry ``ctx.run_ts``.
    """
    bronze_dimension_from_csv(spark, csv_path, ctx)
    bronze_series_from_json(spark, json_path, ctx, schema=schema, **read_options)
    silver_dimension(spark, ctx)
    silver_series(spark, ctx)
    return gold_published(spark, ctx)


class NoEarlierVersion(RuntimeError):
    """A rollback lacks a stored version to go back to."""


def roll_back(spark: SparkSession, layout: Layout) -> None:
    """Put the five layer tables back to what they were before the latest refresh.

    Only names are pointed back at the versions still stored, so no raw files are needed. Every table is
    looked at first: if one that the latest refresh replaced has no earlier version, or its files are
    gone, nothing changes. A rollback that stopped partway is completed by running it again: it
    only touches tables that still show the latest refresh. Another one after that goes back further.
    """
    layers = {"bronze": (B_LOCATION, B_VACCINATIONS), "silver": (S_LOCATION, S_VACCINATIONS), "gold": (G_VACCINATIONS,)}
    versions = {name: table_versions(spark, name) for layer, tables in layers.items() for name in (layout.table_name(layer, t) for t in tables)}
    latest = max(v[0].run for v in versions.values())
    behind = {name: v[1:] for name, v in versions.items() if v[0].run == latest}
    for name, earlier in behind.items():
        try:
            spark.read.parquet(earlier[0].folder)
        except (IndexError, AnalysisException) as e:
            raise NoEarlierVersion(f"{name} has no earlier version to go back to") from e
    for name, earlier in behind.items():
        register(spark, name, earlier[0].folder, versions=earlier)


# ---------------------------------------------------------------- validated silver series

Q_READINGS = "q_readings"


def quarantine_series(spark: SparkSession, docs: DataFrame, ctx: RunContext) -> tuple[Published, Published]:
    """Route every reading to silver or to quarantine, and count both.

    A reading is rejected with the first reason that applies: a NULL element, a document
    without a code, or a date that is not a valid yyyy-MM-dd date. Accepted readings are
    published as ``s_vaccinations`` exactly as ``silver_series`` would give them;
    rejected ones as ``q_readings`` with ``country``, ``iso_code``, ``raw_date`` and
    ``reason``. Each write counts its rows as it goes.
    """
    ensure_layer(spark, ctx, "silver")
    tagged = tag_readings(docs)
    good = _publish(stamp(accepted_readings(tagged), "updated_at", ctx.run_ts), ctx, "silver", S_VACCINATIONS, count=True)
    bad = _publish(stamp(rejected_readings(tagged), "updated_at", ctx.run_ts), ctx, "silver", Q_READINGS, count=True)
    return good, bad
