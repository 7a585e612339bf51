"""Data-quality checks: schema conformance, quarantines, and dimension/series consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from vaxlake.functions.dates import parse_date
from vaxlake.operators.flatten import document_columns, element_fields


# ---------------------------------------------------------------- schema of the series input

def _whole_number(t: DataType) -> bool:
    return isinstance(t, (ByteType, ShortType, IntegerType, LongType)) or (
        isinstance(t, DecimalType) and t.scale == 0
    )


def series_schema_problems(schema: StructType, array_col: str = "data") -> list[tuple[str, str]]:
    """Problems that stop a series from being flattened, as (dotted column, problem) pairs.

    Required: top-level ``country`` and ``iso_code`` strings, and ``data`` an array of
    structs whose elements carry ``date`` (string) and ``total_vaccinations`` (a whole-
    number type). ``name_clash`` marks a reading field named like a top-level column
    other than ``data`` (compared case-insensitively, as Spark resolves names), which
    would collide once the reading is expanded.
    """
    problems: list[tuple[str, str]] = []
    top = {f.name: f.dataType for f in schema.fields}

    def need(name: str, ok, where: dict, path: str) -> None:
        if name not in where:
            problems.append((path, "missing"))
        elif not ok(where[name]):
            problems.append((path, "wrong_type"))

    need("country", lambda t: isinstance(t, StringType), top, "country")
    need("iso_code", lambda t: isinstance(t, StringType), top, "iso_code")
    arr = top.get(array_col)
    if arr is None:
        problems.append((array_col, "missing"))
        return problems
    if not (isinstance(arr, ArrayType) and isinstance(arr.elementType, StructType)):
        problems.append((array_col, "wrong_type"))
        return problems
    inner = {f.name: f.dataType for f in arr.elementType.fields}
    need("date", lambda t: isinstance(t, StringType), inner, f"{array_col}.date")
    need("total_vaccinations", _whole_number, inner, f"{array_col}.total_vaccinations")
    outer = {n.lower() for n in top if n != array_col}
    for name in inner:
        if name.lower() in outer:
            problems.append((f"{array_col}.{name}", "name_clash"))
    return problems


class SchemaProblems(ValueError):
    """Raised when a series input does not have the shape the silver job needs."""

    def __init__(self, problems: list[tuple[str, str]]):
        self.problems = problems
        super().__init__("series schema does not conform: " + ", ".join(f"{c} {p}" for c, p in problems))


def schema_problems_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """``series_schema_problems`` as a DataFrame of (column, problem); empty when it conforms."""
    return spark.createDataFrame(series_schema_problems(schema), "column string, problem string")


# ---------------------------------------------------------------- reading quarantine

def tag_readings(docs: DataFrame, array_col: str = "data") -> DataFrame:
    """Every array element with the first reason it is unusable, or NULL when it is usable.

    ``null_reading`` for a NULL element, ``missing_code`` for a document without a code,
    ``bad_date`` for a date that is not a valid yyyy-MM-dd calendar date.
    """
    keep = document_columns(docs, array_col, ("ingest_dt",))
    fields = element_fields(docs, array_col)
    el = docs.select(*keep, F.explode(array_col).alias("_r"))
    reason = (
        F.when(F.col("_r").isNull(), F.lit("null_reading"))
        .when(F.col("iso_code").isNull(), F.lit("missing_code"))
        .when(parse_date(F.col("_r.date")).isNull(), F.lit("bad_date"))
    )
    return el.select(*keep, *[F.col(f"_r.{f}").alias(f) for f in fields], reason.alias("reason"))


def rejected_readings(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull()).select(
        "country", "iso_code", F.col("date").alias("raw_date"), "reason"
    )


def accepted_readings(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNull()).drop("reason").withColumn("date", parse_date("date"))


# ---------------------------------------------------------------- dimension and series consistency

def dimension_key_conflicts(locations: DataFrame) -> DataFrame:
    """Codes listed more than once, how many distinct raw lists they carry (NULL counts as one)."""
    return (
        locations.where(F.col("iso_code").isNotNull())
        .groupBy("iso_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count_distinct("vaccines") + F.max(F.col("vaccines").isNull().cast("int"))).alias("distinct_lists"),
        )
        .where(F.col("rows") > 1)
        .withColumn("conflicting", F.col("distinct_lists") > 1)
    )


def unmatched_readings(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Reading codes with no dimension row: their reading count and date range.

    Readings are reduced to one row per code before the anti-join, so the join moves
    one row per code, not one per reading.
    """
    per_code = (
        readings.where(F.col("iso_code").isNotNull())
        .groupBy("iso_code")
        .agg(F.count(F.lit(1)).alias("readings"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )
    codes = locations.select("iso_code").where(F.col("iso_code").isNotNull()).distinct()
    return per_code.join(codes, on="iso_code", how="left_anti")


def locations_without_readings(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct (location, iso_code) dimension pairs whose code no reading carries (or NULL)."""
    reading_codes = readings.select("iso_code").where(F.col("iso_code").isNotNull()).distinct()
    pairs = locations.select("location", "iso_code").distinct()
    return pairs.join(reading_codes, on="iso_code", how="left_anti").select("location", "iso_code")


def observation_date_check(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """Stated last observation date against the last date the series reports, per dimension row."""
    last = (
        readings.where(F.col("iso_code").isNotNull() & F.col("date").isNotNull())
        .groupBy("iso_code")
        .agg(F.max("date").alias("last_reading_date"))
    )
    rows = (
        locations.where(F.col("iso_code").isNotNull())
        .select("iso_code", "location", "last_observation_date")
        .distinct()
        .withColumn("stated", parse_date("last_observation_date"))
    )
    status = (
        F.when(F.col("stated").isNull(), F.lit("bad_date"))
        .when(F.col("last_reading_date").isNull(), F.lit("no_readings"))
        .when(F.col("stated") == F.col("last_reading_date"), F.lit("match"))
        .when(F.col("stated") < F.col("last_reading_date"), F.lit("stale"))
        .otherwise(F.lit("ahead"))
    )
    return rows.join(last, on="iso_code", how="left").select(
        "iso_code", "location", "last_observation_date", "stated", "last_reading_date", status.alias("status")
    )


def reconcile_feed_with_series(daily_series: DataFrame, latest_feed: DataFrame) -> DataFrame:
    """Compare, per (iso_code, date), the series' total with the feed's latest revision.

    Both inputs hold one row per (iso_code, date) with ``total_vaccinations`` (NULL when
    unknown). A full outer join keeps keys present on one side only. ``status`` is
    ``only_series`` or ``only_feed`` for a one-sided key, ``both_missing``,
    ``series_missing`` or ``feed_missing`` when a total is NULL, and otherwise
    ``match``, ``feed_higher`` or ``series_higher``; ``difference`` is feed minus series.
    """
    s = daily_series.select("iso_code", "date", F.col("total_vaccinations").alias("series_total"), F.lit(True).alias("_s"))
    f = latest_feed.select("iso_code", "date", F.col("total_vaccinations").alias("feed_total"), F.lit(True).alias("_f"))
    joined = s.join(f, ["iso_code", "date"], "full_outer")
    status = (
        F.when(F.col("_f").isNull(), F.lit("only_series"))
        .when(F.col("_s").isNull(), F.lit("only_feed"))
        .when(F.col("series_total").isNull() & F.col("feed_total").isNull(), F.lit("both_missing"))
        .when(F.col("series_total").isNull(), F.lit("series_missing"))
        .when(F.col("feed_total").isNull(), F.lit("feed_missing"))
        .when(F.col("feed_total") == F.col("series_total"), F.lit("match"))
        .when(F.col("feed_total") > F.col("series_total"), F.lit("feed_higher"))
        .otherwise(F.lit("series_higher"))
    )
    return joined.select(
        "iso_code",
        "date",
        "series_total",
        "feed_total",
        (F.col("feed_total") - F.col("series_total")).alias("difference"),
        status.alias("status"),
    )


# ---------------------------------------------------------------- rows without a code

def resolve_missing_codes(documents: DataFrame, reports: DataFrame, locations: DataFrame) -> DataFrame:
    """The code that ``locations`` has for each country name among rows without one.

    Names match if they are equal in lower case without outer blanks. ``iso_code`` is given only if
    all matching locations share one code; ``candidates`` counts their codes. ``documents`` and
    ``reports`` count the rows that need it, copies of a report once. Each input is reduced to one row
    per name before the joins.
    """
    docs = documents.where("iso_code is null").groupBy("country").agg(F.count(F.lit(1)).alias("documents"), F.lit(0).cast("long").alias("reports"))
    sent = reports.where("iso_code is null").select("country", "report_id").distinct().groupBy("country").agg(F.lit(0).cast("long").alias("documents"), F.count(F.lit(1)).alias("reports"))
    names = docs.union(sent).groupBy("country").agg(F.sum("documents").alias("documents"), F.sum("reports").alias("reports"))
    codes = locations.where("iso_code is not null").select(F.lower(F.trim("location")).alias("_name"), "iso_code").distinct()
    known = codes.groupBy("_name").agg(F.count(F.lit(1)).alias("candidates"), F.min("iso_code").alias("iso_code"))
    return names.join(known, F.lower(F.trim("country")) == F.col("_name"), "left").select(
        "country", "documents", "reports", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.when(F.col("candidates") == 1, F.col("iso_code")).alias("iso_code")
    )
