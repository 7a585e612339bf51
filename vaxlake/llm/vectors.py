"""Near-duplicate embeddings by lattice hashing.

Random projections of a unit vector, eight at a time, are rounded to the closest point of the
E8 lattice, the densest packing of eight dimensions: its cells are rounder than a grid's, so
close vectors share a cell more often for the same number of cells. Each of several tables has
projections of its own, and a vector also looks into the cells next to its own. Vectors that
meet are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.llm.frames import arrow_map, components, stored

#: Vectors compared with as many others at once; a larger group is dealt out in pairs of blocks.
BLOCK = 2000


def _e8(x: np.ndarray) -> np.ndarray:
    """The closest E8 point of each row of ``x``, doubled to whole numbers (Conway and Sloane, 1982):
    E8 is the lattice of whole points with an even sum and the same moved by one half."""

    def even(y):
        near = np.rint(y)
        off = y - near
        odd = np.flatnonzero(near.sum(1) % 2)
        worst = np.abs(off[odd]).argmax(1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return near

    a, b = even(x), even(x - 0.5) + 0.5
    return np.rint(2 * np.where((((x - a) ** 2).sum(1) <= ((x - b) ** 2).sum(1))[:, None], a, b)).astype(np.int64)


def lattice_cells(unit: np.ndarray, *, tables: int, probes: int, width: float, seed: int = 0) -> np.ndarray:
    """For each unit vector and table the hash of its own cell, then of ``probes`` neighbouring
    cells: those reached by stepping from the vector away from its cell's centre."""
    rng = np.random.default_rng(seed)
    way = rng.normal(0, 1 / width, (tables, unit.shape[1], 8))
    shift = rng.uniform(0, 1, (tables, 8))
    odd = rng.integers(1, 1 << 62, 8) | 1
    out = np.empty((len(unit), tables, probes + 1), np.int64)
    for t in range(tables):
        x = unit @ way[t] + shift[t]
        own = _e8(x)
        away = x - own / 2
        # Next cells lie along the 240 shortest lattice vectors; the largest parts of the
        # remainder tell which are closest.
        rank = np.argsort(-np.abs(away), axis=1)
        sign = np.where(away >= 0, 2, -2)
        cells = [own]
        for i, j in [(0, 1), (0, 2), (1, 2), (0, 3), (1, 3), (2, 3), (0, 4)][: max(probes - 1, 0)]:
            step = own.copy()
            for k in (rank[:, i], rank[:, j]):
                step[np.arange(len(own)), k] += sign[np.arange(len(own)), k]
            cells.append(step)
        if probes:
            half = np.where(away >= 0, 1, -1)
            odd_minus = np.flatnonzero((half < 0).sum(1) % 2)
            half[odd_minus, rank[odd_minus, -1]] *= -1
            cells.append(own + half)
        out[:, t] = np.stack([(c * odd).sum(1) * np.int64(tables) + t for c in cells], 1)
    return out


def _units(column) -> list[bytes | None]:
    """Rows of an Arrow list column as unit vectors in double precision; None where a row has none."""
    out: list[bytes | None] = []
    for r in column.to_pylist():
        v = np.array(r if r and None not in r else [0], np.float64)
        top = np.abs(v).max()
        if np.isfinite(top) and top > 0:
            v /= top
            out.append((v / np.sqrt(v @ v)).tobytes())
        else:
            out.append(None)
    return out


def _blocks(rows: DataFrame, group: str) -> DataFrame:
    """Each row of a group once for every pair of blocks that its block is in, as ``(group, i, j, mine)``.

    Most groups are one block. The number of blocks follows the group's size, so that no task
    gets more than two blocks of one group, and every two rows meet in one task.
    """
    size = rows.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1").withColumn("_n", F.ceil(F.col("_n") / BLOCK))
    dealt = rows.join(size, group).withColumn("_b", F.pmod(F.xxhash64("vec"), "_n").cast("int"))
    other = F.explode(F.sequence(F.lit(0), (F.col("_n") - 1).cast("int")))
    return dealt.withColumn("_o", other).withColumn("i", F.least("_b", "_o")).withColumn("j", F.greatest("_b", "_o")).drop("_n", "_o")


def _each_group(df: DataFrame, by: list[str], work, schema: str) -> DataFrame:
    """``work`` applied to each group's columns as numpy arrays; it returns the new columns.

    Most groups are tiny, so many are taken from each Arrow batch. A batch's last group waits for the next.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def starts(t):
        return np.r_[0, 1 + np.flatnonzero(np.any([np.diff(t[k].to_numpy()) != 0 for k in by], axis=0))]

    def results(t):
        columns, edges = {k: t[k].to_numpy() for k in t.column_names}, [*starts(t).tolist(), t.num_rows]
        done = [work({k: v[a:b] for k, v in columns.items()}) for a, b in zip(edges, edges[1:])]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*done)], names)

    def run(batches):
        held = None
        for b in batches:
            if b.num_rows:
                t = pa.Table.from_batches([b]) if held is None else pa.concat_tables([held, pa.Table.from_batches([b])])
                begin = int(starts(t)[-1])
                if begin:
                    yield results(t.slice(0, begin))
                held = t.slice(begin)
        if held is not None:
            yield results(held)

    return arrow_map(df.repartition(*by).sortWithinPartitions(*by), run, schema)


def _pairs(t, least: float):
    """Row numbers ``a < b`` of linked rows in one block pair, each pair of rows in one block pair only."""
    unit = np.stack([np.frombuffer(u, np.float64) for u in t["unit"]])
    block, i, j = t["_b"], t["i"][0], t["j"][0]
    diagonal = i == j
    left = np.flatnonzero(block == i)
    right = left if diagonal else np.flatnonzero(block == j)
    for at in range(0, len(left), 500):
        a, b = np.nonzero(unit[left[at : at + 500]] @ unit[right].T >= least)
        a = left[at + a]
        b = right[b]
        yield (a[a < b], b[a < b]) if diagonal else (a, b)


def near_vectors(
    table: DataFrame, *, key: str = "vec_id", vector: str = "embedding", within: str = "label",
    cosine: float = 0.93, tables: int = 12, probes: int = 4, width: float = 1.5,
) -> DataFrame:
    """One row ``(key, n_links, component_id, kept)`` for each row of ``table``.

    Vectors are linked if ``within`` is equal and not null, they are equally long and their cosine
    is at least ``cosine`` in double precision. ``component_id`` is the smallest key that links lead to, the
    row's own included; ``kept`` marks that row. Null, empty and zero vectors and those with null or
    non-finite parts have no links.

    Hashing finds which vectors hang together; within each group found, all pairs are then
    compared, so ``n_links`` counts every link inside it. Equal vectors are one row throughout.
    """
    rows = table.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(within).cast("string").alias("within"))

    def units(batches):
        for b in batches:
            units = [u if g else None for u, g in zip(_units(b.column("vector")), b.column("within").is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([b.column("key"), b.column("within"), pa.array(units, pa.binary())], ["key", "within", "bytes"])

    kind = rows.schema["key"].dataType.simpleString()
    every = stored(arrow_map(rows, units, f"key {kind}, within string, bytes binary").withColumn("vec", F.when(F.col("bytes").isNotNull(), F.xxhash64("within", "bytes"))), "unit-vectors")
    distinct = stored(every.where("vec is not null").groupBy("vec").agg(F.first("bytes").alias("bytes"), F.first("within").alias("within"), F.count("*").alias("copies")), "distinct-vectors")

    def hashed(batches):
        for b in batches:
            units = b.column("bytes").to_pylist()
            sizes = np.array([len(u) for u in units], np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                unit = np.frombuffer(b"".join(units[i] for i in rows), np.float64).reshape(len(rows), -1)
                cells = lattice_cells(unit, tables=tables, probes=probes, width=width).reshape(len(rows), -1)
                n = cells.shape[1]
                at = pa.array(np.repeat(rows, n))
                home = np.tile(np.arange(n) % (probes + 1) == 0, len(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.ravel()), b.column("within").take(at), pa.array(np.full(cells.size, size)), b.column("vec").take(at), pa.array(home)],
                    ["cell", "within", "size", "vec", "home"],
                )

    cells = arrow_map(distinct, hashed, "cell long, within string, size long, vec long, home boolean").withColumn("cell", F.xxhash64("cell", "within", "size"))
    lived = cells.where("home").select("cell").distinct()
    met = _blocks(cells.join(lived, "cell", "left_semi").select("cell", "vec").distinct(), "cell").join(distinct.select("vec", F.col("bytes").alias("unit")), "vec")

    def linked(t):
        """Links enough to hold together what hangs together here."""
        vec, root = t["vec"], np.arange(len(t["vec"]))
        for a, b in _pairs(t, cosine):
            while len(a):
                low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
                apart = low < high
                a, b = a[apart], b[apart]
                np.minimum.at(root, high[apart], low[apart])
                while (root != root[root]).any():
                    root = root[root]
        own = np.flatnonzero(root != np.arange(len(root)))
        return vec[own], vec[root[own]]

    links = _each_group(met, ["cell", "i", "j"], linked, "a long, b long")
    groups = stored(components(links), "vector-groups")

    def counted(t):
        n, copies = np.zeros(len(t["vec"]), np.int64), t["copies"]
        for a, b in _pairs(t, cosine):
            np.add.at(n, a, copies[b])
            np.add.at(n, b, copies[a])
        return t["vec"], n

    inside = _blocks(groups.withColumnRenamed("node", "vec"), "component").join(distinct.select("vec", F.col("bytes").alias("unit"), "copies"), "vec")
    counts = _each_group(inside, ["component", "i", "j"], counted, "vec long, links long").groupBy("vec").agg(F.sum("links").alias("links"))
    known = distinct.select("vec", "copies").join(counts, "vec", "left").join(groups.withColumnRenamed("node", "vec"), "vec", "left")
    known = known.select("vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component"))
    named = every.join(known, "vec", "left")
    least = named.where("component is not null").groupBy("component").agg(F.min("key").alias("least"))
    own = F.coalesce("least", "key")
    return named.join(least, "component", "left").select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), F.col("key").eqNullSafe(own).alias("kept"))
