"""Input tables stored as Parquet, one ``<name>.parquet`` per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOCATIONS = "locations"
VACCINATIONS = "vaccinations"
REPORTS = "vaccination_reports"
POPULATIONS = "populations"


def input_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan input table ``name``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(input_path(base_dir, name))
