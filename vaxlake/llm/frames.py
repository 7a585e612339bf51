"""DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxlake.workspace import checkpoint_root, fresh_folder, ship_to_executors


def arrow_map(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_to_executors(df.sparkSession)
    return df.mapInArrow(work, schema)


def in_parts(batches: Iterable[pa.RecordBatch], size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches of at most ``size`` bytes or one row.

    Spark counts a batch by rows. What is worked out from texts takes many times their size, so
    doing a part at a time keeps a worker's memory small.
    """
    for b in batches:
        if b.nbytes <= size or b.num_rows < 2:
            yield b
        else:
            half = b.num_rows // 2
            yield from in_parts([b.slice(0, half), b.slice(half)], size)


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back.

    The result has no lineage: later steps, repeated steps and tasks that run again after a
    lost executor all see the same rows.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, by: str, buckets: int, purpose: str) -> DataFrame:
    """``stored``, with rows in buckets by the column ``by``: joining something by it leaves them where they are."""
    spark, name = df.sparkSession, f"{purpose.replace('-', '_')}_{uuid4().hex}"
    df.write.bucketBy(buckets, by).option("path", fresh_folder(spark, purpose)).saveAsTable(name, format="parquet")
    found = spark.table(name)
    found.schema  # resolved before the name goes; the files stay
    spark.sql(f"DROP TABLE {name}")
    return found


def shared_if_small(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` rows; otherwise joins shuffle it."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def in_fold(doc_id: str, fold: int, parts: int) -> Column:
    """Whether CRC-32 of the id's decimal text leaves remainder ``fold`` by ``parts``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == fold, F.lit(False))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected links ``(a, b)``: one row ``(node, component)`` for
    every node with a link to another, where ``component`` is its smallest reachable node.

    Alternates the two star operations of Kiveris et al. (2014): each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Links only ever move to
    smaller nodes, chains shorten exponentially, and no node's neighbours are gathered in one
    place: the smallest is an aggregate, joined back to the links.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(low.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node").union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
