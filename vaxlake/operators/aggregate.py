"""Per-period maxima of a running total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.config import TOTAL


def with_period(df: DataFrame, date_col: str = "date", period: str = "month") -> DataFrame:
    """Add ``year`` (and ``month`` for monthly periods); a NULL date gives NULL parts."""
    out = df.withColumn("year", F.year(date_col))
    if period == "month":
        out = out.withColumn("month", F.month(date_col))
    elif period != "year":
        raise ValueError(f"unknown period {period!r}")
    return out


def period_max(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str = "date",
    value_col: str = TOTAL,
    period: str = "month",
) -> DataFrame:
    """The greatest ``value_col`` per ``keys`` and calendar period of ``date_col``.

    The value is a running total, so a period's figure is the highest total reached in
    it, not a sum: repeats and dips leave it unchanged. A NULL date forms the NULL
    period. Spark aggregates partially before the shuffle, so a hot key or a heavily
    repeated document is reduced on the map side. Keys may be arrays (compared item by
    item).
    """
    parts = ["year", "month"] if period == "month" else ["year"]
    return (
        with_period(df, date_col, period)
        .groupBy(*keys, *parts)
        .agg(F.max(value_col).alias(value_col))
    )
