"""Raw file readers: delimited text and multi-line JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: About how many documents one written JSON file holds.
DOCS_PER_FILE = 200


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Read headered delimited text, every column a string exactly as written.

    No type inference and no trimming. Fields holding the delimiter or quotes must be
    quoted with inner quotes doubled (RFC 4180); ``escape='"'`` makes the reader undo
    the doubling, which Spark's default backslash escape would mis-split. An empty
    field reads as NULL. Uncompressed text splits into many tasks, so one large file
    is read in parallel; pass ``multiLine="true"`` only for fields holding line breaks,
    which makes every file a single task.
    """
    opts = {
        "header": str(header).lower(),
        "inferSchema": "false",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "multiLine": "false",
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    opts.update(options)
    return spark.read.options(**opts).csv(path)


def read_json_documents(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sampling_ratio: float | None = None,
    multi_line: bool = True,
    **options: str,
) -> DataFrame:
    """Read multi-line JSON files: one row per element of a top-level array, or per bare object.

    With ``multi_line=False`` the files are JSON Lines instead (one document per line),
    which Spark splits into many tasks per file; use that shape for large deliveries.

    The nested schema is inferred unless one is given. Inference is a full extra pass
    over every file; passing the schema skips it, and ``sampling_ratio`` infers from that
    fraction of the files instead (a field present only in unsampled files is then not
    seen). A malformed or truncated file fails the read (``FAILFAST``) instead of
    yielding a row of NULLs. A multi-line file cannot be split, so parallelism comes
    from the number of files.
    """
    if sampling_ratio is not None:
        options = {**options, "samplingRatio": str(sampling_ratio)}
    reader = spark.read.options(multiLine=str(multi_line).lower(), mode="FAILFAST", **options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json_documents(docs: DataFrame, folder: str, files: int | None = None, mode: str = "errorifexists") -> str:
    """Documents as ``files`` gzipped multi-line JSON files, each one top-level array of objects.

    JSON repeats every field name in every reading, so gzip leaves about a tenth of it. It costs no
    parallelism, as a multi-line file is read by one task anyway.

    Documents are dealt round-robin into ``files`` buckets (so repeated documents are
    spread too); each bucket becomes one text record
    holding its array, and ``maxRecordsPerFile=1`` gives every record its own file.
    With ``mode="append"`` the new files join those already in ``folder``. Without
    ``files``, the number of files grows with the documents (about ``DOCS_PER_FILE`` per
    file, at least one per core), so no file and no task holds an unbounded share.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if files is None:
        files = max(cores, -(-docs.count() // DOCS_PER_FILE))
    spread = docs.repartition(cores)
    as_json = spread.select(F.to_json(F.struct(*docs.columns)).alias("doc"))
    if files > 1:
        as_json = as_json.withColumn("_bucket", F.monotonically_increasing_id() % files)
    else:
        as_json = as_json.withColumn("_bucket", F.lit(0))
    arrays = as_json.groupBy("_bucket").agg(
        F.concat(F.lit("[\n"), F.array_join(F.collect_list("doc"), ",\n"), F.lit("\n]")).alias("value")
    )
    arrays.select("value").write.mode(mode).options(maxRecordsPerFile=1, compression="gzip").text(folder)
    return folder
