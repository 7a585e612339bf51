"""Flattening nested series documents into readings.

A series document holds a location's ``country`` and ``iso_code`` and an array
``data`` of reading structs. Silver readings are one row per array element.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from vaxlake.functions.dates import parse_date

# The reading fields in the order the series publisher documents them; fields found
# in the data beyond these follow in the order the schema gives them.
READING_FIELDS = (
    "date",
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_boosters",
    "daily_vaccinations_raw",
    "daily_vaccinations",
    "total_vaccinations_per_hundred",
    "people_vaccinated_per_hundred",
    "daily_vaccinations_per_million",
)

# Document-level columns in their documented order.
DOCUMENT_FIELDS = ("country", "iso_code")


def ordered(names: Sequence[str], preferred: Sequence[str]) -> list[str]:
    """``names`` with the ``preferred`` ones first, in preferred order, then the rest as given."""
    have = set(names)
    return [n for n in preferred if n in have] + [n for n in names if n not in set(preferred)]


def element_fields(df: DataFrame, array_col: str = "data") -> list[str]:
    """Names of the struct fields inside array column ``array_col``, in documented order."""
    dtype = df.schema[array_col].dataType
    if not isinstance(dtype, ArrayType) or not isinstance(dtype.elementType, StructType):
        raise TypeError(f"column {array_col!r} is not an array of structs: {dtype.simpleString()}")
    return ordered(dtype.elementType.fieldNames(), READING_FIELDS)


def document_columns(df: DataFrame, array_col: str = "data", drop: Sequence[str] = ()) -> list[str]:
    """The document's own columns (everything but the array and ``drop``), documented ones first."""
    return ordered([c for c in df.columns if c != array_col and c not in drop], DOCUMENT_FIELDS)


def expand_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Promote every field of ``struct_col`` to a top-level column and drop the struct.

    Fields keep their names and types and follow the other columns; a NULL struct gives
    NULL in every field column. New fields in the data appear without code changes.
    """
    others = [F.col(c) for c in df.columns if c != struct_col]
    return df.select(*others, f"{struct_col}.*")


def explode_records(
    df: DataFrame,
    array_col: str = "data",
    with_pos: bool = True,
    outer: bool = False,
    drop: Sequence[str] = (),
) -> DataFrame:
    """One row per array element, the document's own columns repeated, element fields expanded.

    ``pos`` is the element's 0-based position. Without ``outer``, documents whose array
    is NULL or empty give no row; with it they give one row with ``pos`` and every field
    NULL. A NULL element gives a row whose fields are all NULL.
    """
    fields = element_fields(df, array_col)
    keep = document_columns(df, array_col, drop)
    gen = F.posexplode_outer(array_col) if outer else F.posexplode(array_col)
    exploded = df.select(*keep, gen.alias("pos", "_reading"))
    cols = [F.col(c) for c in keep]
    if with_pos:
        cols.append(F.col("pos"))
    cols += [F.col(f"_reading.{f}").alias(f) for f in fields]
    return exploded.select(*cols)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows round-robin over every core when the input has fewer partitions than cores.

    A multi-line JSON file is read by one task, and a small bronze table may be one
    Parquet row group; exploding such input would leave most cores idle while one task
    multiplies every document into hundreds of readings. Input that already has enough
    partitions is returned as it is, with no shuffle.

    Apply it to a freshly read input (a scan and narrow steps): counting the partitions
    of a plan that already shuffles would make adaptive execution run that shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect): leave the plan as it is
        return df
    return df if parts >= cores else df.repartition(cores)


def silver_readings(
    docs: DataFrame,
    fields: Sequence[str] | None = None,
    array_col: str = "data",
    date_col: str = "date",
    drop: Sequence[str] = ("ingest_dt",),
) -> DataFrame:
    """Silver readings: one row per element of every document's array, date parsed.

    Documents with a NULL or empty array give no rows; a NULL element gives one row whose
    reading columns are all NULL; roll-ups, NULL codes and NULL measures are all kept.

    With ``fields`` given, only those reading fields are carried. They are projected as
    ``arrays_zip(data.f1, data.f2, ...)`` before the explode, which Spark's nested schema
    pruning pushes into the Parquet scan, so the other reading fields are never read.
    The rows are the same: a NULL element becomes a struct of NULLs, which flattens to
    the same all-NULL reading.
    """
    keep = document_columns(docs, array_col, drop)
    if fields is None:
        out = explode_records(docs, array_col, with_pos=False, drop=drop)
    else:
        zipped = F.arrays_zip(*[F.col(f"{array_col}.{f}").alias(f) for f in fields])
        out = docs.select(*keep, F.explode(zipped).alias("_reading")).select(
            *keep, *[F.col(f"_reading.{f}").alias(f) for f in fields]
        )
    if date_col in out.columns:
        out = out.withColumn(date_col, parse_date(date_col))
    return out
