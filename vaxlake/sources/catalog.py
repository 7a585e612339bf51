"""Catalog databases and published tables.

A layer is a catalog database with a storage location. A published table is an
external table at an explicit path, replaced whole, rows and schema, on every run.

Without a transactional table format, Spark's own ``saveAsTable(mode="overwrite")``
deletes the old files before the new ones are complete, so a failed job loses the
table. ``publish_table`` instead writes every version into a fresh folder under the
table's path and only then points the name at it: a failed write leaves the previous
version registered and readable. The swap (two renames) is not atomic for
concurrent readers, so one writer per table is assumed. Superseded version folders
stay in place until ``remove_superseded`` deletes them, which it does only for versions
that the same run published; older ones are left for the owner of the storage to expire.

With ``fmt="delta"`` (when Delta Lake is installed) the write goes straight to Delta,
whose transaction log already makes the overwrite atomic.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: The version folders that this run has published, by table name.
_published: dict[str, set[str]] = {}


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create database ``name`` at ``location`` unless it exists; an existing one keeps its location."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        args={"name": name, "location": location},
    )


def database_locations(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per database: its name and the location the catalog records for it."""
    frames = [
        spark.sql("DESCRIBE DATABASE IDENTIFIER(:name)", args={"name": n})
        .where(F.col("info_name") == "Location")
        .select(F.lit(n).alias("database"), F.col("info_value").alias("location"))
        for n in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def version_folder(path: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass
class Version:
    """A stored version of a table: its folder and the run that published it (empty if unknown)."""

    folder: str
    run: str = ""


#: Table property that lists a table's current version and those before it, newest first.
VERSIONS = "vaxlake.versions"
#: How many versions it lists; a catalog may limit a property's length.
KEPT_VERSIONS = 6


def table_versions(spark: SparkSession, name: str) -> list[Version]:
    """The current version of table ``name`` and the ones that it replaced, newest first."""
    found = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == VERSIONS).first()
    return [Version(*v) for v in json.loads(found["value"])] if found else [Version(table_folder(spark, name))]


def publish_table(df: DataFrame, name: str, path: str, fmt: str = "parquet", run: str = "") -> str:
    """Replace table ``name`` (rows and schema) with ``df``, stored under ``path``.

    Returns the folder now holding the table's files, which the catalog notes as published by
    ``run``. Never appends. If writing
    ``df`` fails, the previously published version stays registered and readable.
    """
    spark = df.sparkSession
    if fmt == "delta":
        (df.write.format("delta").mode("overwrite").option("overwriteSchema", "true")
           .saveAsTable(name, path=path))
        return path
    folder = version_folder(path)
    df.write.format(fmt).mode("errorifexists").save(folder)
    _published.setdefault(name, set()).add(folder)
    before = table_versions(spark, name) if spark.catalog.tableExists(name) else []
    register(spark, name, folder, fmt, versions=[Version(folder, run), *before])
    return folder


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder that table ``name`` points to."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def _plain(folder: str) -> str:
    """A folder's path in one spelling: local paths may come with or without ``file:``."""
    return re.sub(r"^file:/*(?=/)", "", folder).rstrip("/")


def remove_superseded(spark: SparkSession, name: str) -> list[str]:
    """Delete the stored versions of table ``name`` that this run published and later replaced.

    The current version, other tables' folders and anything that this run didn't write stay. A
    version that another table of the database points to stays too. A table can't be rolled back to a
    version that is gone. Returns the folders deleted: none if the table was published once, or on a second call.
    """
    database = name.rpartition(".")[0] or spark.catalog.currentDatabase()
    shown = spark.sql(f"SHOW TABLE EXTENDED IN {database} LIKE '*'").where("not isTemporary")
    used = {_plain(r["place"]) for r in shown.select(F.regexp_extract("information", r"(?m)^Location: (.*)$", 1).alias("place")).collect()}
    if _plain(table_folder(spark, name)) not in used:
        raise RuntimeError(f"the catalog doesn't tell where the tables of {database} are stored")
    gone = []
    for folder in sorted(_published.get(name, ())):
        if _plain(folder) in used:
            continue
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _published[name].discard(folder)
        gone.append(folder)
    return gone


def register(spark: SparkSession, name: str, folder: str, fmt: str = "parquet", schema: StructType | None = None, versions: list[Version] | None = None) -> None:
    """Point table ``name`` at ``folder``, with the schema of its files unless one is given.

    ``versions`` is noted for ``table_versions``.

    The new version is registered under a name of its own and then renamed; if that fails, the
    old version gets its name back.
    """
    mark = uuid.uuid4().hex[:8]
    new, old = f"{name}_new_{mark}", f"{name}_old_{mark}"
    spark.catalog.createTable(new, path=folder, source=fmt, schema=schema)
    if versions:
        noted = json.dumps([(v.folder, v.run) for v in versions[:KEPT_VERSIONS]]).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {new} SET TBLPROPERTIES ('{VERSIONS}' = '{noted}')")
    exists = spark.catalog.tableExists(name)
    if exists:
        spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
    try:
        spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    except Exception:
        if exists:
            spark.sql(f"ALTER TABLE {old} RENAME TO {name}")
        raise
    if exists:
        spark.sql(f"DROP TABLE {old}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a published table by its qualified name."""
    return spark.table(name)


def run_sql(spark: SparkSession, text: str, **args: object) -> DataFrame:
    """Ad-hoc SQL over published tables, with named parameters (``:name``) bound safely."""
    return spark.sql(text, args=args or None)
