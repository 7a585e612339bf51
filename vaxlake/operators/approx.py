"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.config import TOTAL


def approx_distinct_per_month(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``iso_code`` values per (year, month) with HyperLogLog++.

    ``rsd`` is the relative standard deviation; at 0.01 a 5% error is five standard
    deviations away. Each task keeps a fixed-
    size sketch per month, so memory does not grow with the data.
    """
    return (
        readings.where(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.approx_count_distinct("iso_code", rsd).alias("locations"))
    )


def approx_quantiles_per_month(monthly: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact group sizes and estimated 0.5 and 0.9 quantiles of monthly maxima per month.

    ``percentile_approx`` returns an actual value of the group, within a rank error of
    ``1/accuracy`` of the group size.
    """
    q = F.percentile_approx(TOTAL, [0.5, 0.9], accuracy)
    return (
        monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("countries"), q.alias("_q"))
        .select("year", "month", "countries", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
