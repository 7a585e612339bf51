"""Audit stamps: one processing timestamp per run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stamp(df: DataFrame, name: str, ts: datetime) -> DataFrame:
    """Add (or replace) column ``name`` holding ``ts`` on every row.

    The value is a literal fixed when the plan is built, so every action over the same
    DataFrame sees the same stamp, unlike ``current_timestamp()`` which each query
    re-evaluates.
    """
    return df.withColumn(name, F.lit(ts).cast("timestamp"))
