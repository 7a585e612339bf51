"""Numbering, per-group top-N, global top-k and total orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxlake.workspace import checkpoint_root


def number_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the row's 1-based position within its ``partition`` group under ``order``.

    ``order`` should be total (end with the group's unique keys) so that ties are broken
    the same way on every run.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_n_per_group(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int, name: str
) -> DataFrame:
    """Keep the first ``n`` rows of every group under ``order``, numbered 1..n in ``name``.

    The ``row_number() <= n`` filter sits right on the window, so Spark plans a
    ``WindowGroupLimit``: every task keeps only its own first ``n`` per group before the
    shuffle, and a hot group costs at most ``n`` rows per task to move.
    """
    return number_within(df, partition, order, name).where(F.col(name) <= F.lit(n))


def global_top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``: per-task top-k, then one merge (no full sort)."""
    return df.orderBy(*order).limit(k)


def total_sort(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort every row: range partitioning on sampled bounds, then a sort within each range.

    Range bounds cannot split rows that are equal in every sort key, so a mass of
    identical rows would all land in one range. A per-row id (stable for a given input
    partitioning) is appended as the last key: equal rows keep their relative freedom
    but are spread over as many ranges as their number needs.
    """
    return df.withColumn("_row", F.monotonically_increasing_id()).orderBy(*order, "_row").drop("_row")


def number_within_large_groups(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str, kind: str = "int"
) -> DataFrame:
    """``number_within`` for a few very large groups (such as one group per month or year).

    A plain window sends each group to one task, so a group holding a large share of
    the rows is numbered by a single task. Here the rows are range-partitioned on
    (group, order) instead, which splits even one huge group into balanced slices:

    1. range-partition and sort, tag each row with its slice, and checkpoint the result
       into the session's reliable checkpoint folder so every later step sees the same
       slices (and a lost executor does not change them);
    2. number rows within each (group, slice), a bounded window per task;
    3. count rows per (group, slice); a running sum over slices gives each slice's
       offset within its group. This table has at most one row per slice per group;
    4. the position is the local number plus the slice offset.

    ``order`` must be a total order within each group; positions have the type ``kind``. A
    cluster session without a checkpoint folder is an error (see
    ``vaxlake.workspace.checkpoint_root``).
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in partition]
    sliced = (
        df.repartitionByRange(*keys, *order)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*partition, "_slice").orderBy(*order))
    )
    counts = sliced.groupBy(*partition, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # Group keys may be NULL (a NULL period is a group of its own): join null-safely.
    renamed = offsets.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(partition)], F.col("_slice").alias("_s"), "_offset"
    )
    cond = [local["_slice"] == renamed["_s"]] + [
        local[c].eqNullSafe(renamed[f"_g{i}"]) for i, c in enumerate(partition)
    ]
    return (
        local.join(renamed, on=cond, how="inner")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast(kind))
        .drop("_slice", "_local", "_offset", "_s", *[f"_g{i}" for i in range(len(partition))])
    )
