"""Near-duplicate documents: an exact Jaccard join on word shingles by rare-first prefix filtering.

Two sets with a Jaccard similarity of at least t share an element among the first
``n - ceil(t * n) + 1`` of each, in any order that all sets follow. With rare shingles first,
these prefixes seldom meet by chance. Documents whose prefixes meet are candidates; sizes,
positions and the spread of the remaining shingles rule most of them out before their sets are
compared, once for each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.llm.frames import arrow_map, components, in_parts, shared_if_small, stored
from vaxlake.llm.text import chunks, encoded, mix, shingle_hashes

#: Shingles are counted by this many hash classes: enough to tell common ones, and a fixed size to share.
CLASSES = 1 << 16


def _sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    return [np.unique(s) for a, b in chunks(texts, 1 << 22) for s in shingle_hashes(texts[a:b], words)]


def _set_id(s: np.ndarray) -> int:
    """A 64-bit name for a set's content."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(s))], np.uint64)).view(np.int64)[0])


def _signed(a: np.ndarray) -> np.ndarray:
    return a.view(np.int64)


def _spread(s: np.ndarray) -> bytes:
    """How many of a set's shingles fall in each of equal ranges of hashes: two to four in each on
    average. Counts stop at 255."""
    bits = max(len(s).bit_length() - 2, 0)
    return np.minimum(np.bincount((s >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _sketch(s: np.ndarray) -> bytes:
    """For each of 1024 ranges of hashes, a bit that says whether an odd number of a set's shingles fall in it.

    Where two sets' bits differ, at least one shingle is in only one of them. The sketch is
    short enough to go along with each of a set's shingles.
    """
    return np.packbits(np.bincount((s >> np.uint64(54)).astype(np.int64), minlength=1024) % 2 == 1).tobytes()


def _apart(x: np.ndarray, y: np.ndarray) -> int:
    """At least how many shingles are in only one of two sets, by their spreads."""
    x, y = (v.astype(np.int64) for v in sorted((x, y), key=len))
    while len(y) > len(x):
        y = np.minimum(y[::2] + y[1::2], 255)
    return int(np.abs(x - y).sum())


def shingle_sets(docs: DataFrame, key: str, text: str, words: int) -> tuple[DataFrame, np.ndarray]:
    """Each document's set name, size, spread and sketch, and how often shingles of each hash class occur."""

    def work(batches):
        total = np.zeros(CLASSES, np.int64)
        for b in in_parts(batches):
            sets = _sets(encoded(b.column("text")), words)
            total += np.bincount((np.concatenate([*sets, np.zeros(0, np.uint64)]) >> np.uint64(48)).astype(np.int64), minlength=CLASSES)
            n = len(sets)
            yield pa.RecordBatch.from_arrays([b.column("key"), pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([_spread(s) for s in sets], pa.binary()), pa.array([_sketch(s) for s in sets], pa.binary()), pa.nulls(n, pa.int32())], names)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(used), kind), pa.nulls(len(used), pa.int64()), pa.array(total[used]), pa.nulls(len(used), pa.binary()), pa.nulls(len(used), pa.binary()), pa.array(used.astype(np.int32))], names)

    from pyspark.sql.pandas.types import to_arrow_type

    names = ["key", "set_id", "n", "spread", "sketch", "class"]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = to_arrow_type(rows.schema["key"].dataType)
    both = stored(arrow_map(rows, work, f"key {rows.schema['key'].dataType.simpleString()}, set_id long, n long, spread binary, sketch binary, class int"), "shingle-sets")
    common = np.zeros(CLASSES, np.int64)
    for r in both.where("class is not null").groupBy("class").agg(F.sum("n").alias("n")).collect():
        common[r["class"]] = r["n"]
    return both.where("class is null").drop("class"), common


def _ordered(s: np.ndarray, common: np.ndarray) -> np.ndarray:
    return s[np.lexsort((s, common[(s >> np.uint64(48)).astype(np.int64)]))]


def _needed(a, b, percent: int):
    """Shared shingles that sets of these sizes need: ``100 * shared >= percent * union``."""
    return -(-percent * (a + b) // (100 + percent))


def prefixes(docs: DataFrame, text: str, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """``(shingle, set_id, n, at)`` for the prefix shingles that several different sets have."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def work(batches):
        for b in in_parts(batches):
            sets = {_set_id(s): s for s in _sets(encoded(b.column("text")), words) if len(s)}
            heads = {k: _ordered(s, shared.value)[: len(s) - -(-percent * len(s) // 100) + 1] for k, s in sets.items()}
            sizes = np.array([len(h) for h in heads.values()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_signed(np.concatenate([*heads.values(), np.zeros(0, np.uint64)]))),
                    pa.array(np.repeat(np.array([*heads], np.int64), sizes)),
                    pa.array(np.repeat(np.array([len(s) for s in sets.values()], np.int32), sizes)),
                    pa.array(np.concatenate([*map(np.arange, sizes), np.zeros(0, int)]).astype(np.int32)),
                ],
                ["shingle", "set_id", "n", "at"],
            )

    def met(batches):
        """Drop repeated rows and the shingles of one set only. The rows are sorted; each batch's
        last row waits for the next batch."""
        held, tie = None, False
        for b in batches:
            t = pa.Table.from_batches([b] if held is None else [held, b]).combine_chunks()
            s, k = t["shingle"].to_numpy(), t["set_id"].to_numpy()
            t = t.filter(pa.array(np.r_[True, (s[1:] != s[:-1]) | (k[1:] != k[:-1])])).combine_chunks()
            s = t["shingle"].to_numpy()
            before = np.r_[tie, s[1:] == s[:-1]]
            yield from t.slice(0, len(s) - 1).filter(pa.array(before[:-1] | before[1:])).to_batches()
            held, tie = t.slice(len(s) - 1).to_batches()[0], bool(before[-1])
        if held is not None and tie:
            yield held

    kind = "shingle long, set_id long, n int, at int"
    rows = arrow_map(docs.select(F.col(text).alias("text")), work, kind)
    return arrow_map(rows.repartition("shingle").sortWithinPartitions("shingle", "n", "set_id"), met, kind)


def _meetings(met: DataFrame, pairs_of, columns: list[str], percent: int, sketched: bool = False) -> DataFrame:
    """``(a, b, shared, spare, least)`` for sets paired within a shingle by ``pairs_of``,
    which gets the last of ``columns`` and the rows at which shingles begin.

    ``shared`` is how many prefix shingles paired them, ``least`` how many their prefixes must
    share if they are similar, and ``spare`` how many more shingles than needed the first of these
    leaves to both. Pairs whose sizes differ too much are left out; where ``met`` has each set's
    ``sketch``, so are those whose sketches differ too much.
    """

    def emit(t):
        s, n, at, ids, part = (t[c].to_numpy() for c in columns)
        n = n.astype(np.int64)
        sketch = np.frombuffer(b"".join(t["sketch"].to_pylist()), np.uint64).reshape(-1, 16) if sketched else None
        out, size = [], 0
        for a, b in pairs_of(part, np.r_[0, np.flatnonzero(np.diff(s)) + 1]):
            fits = (ids[a] != ids[b]) & (100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b]))
            a, b = a[fits], b[fits]
            needed = _needed(n[a], n[b], percent)
            if sketched and len(a):
                apart = [np.bitwise_count(sketch[a[i : i + 65536]] ^ sketch[b[i : i + 65536]]).sum(1, dtype=np.int64) for i in range(0, len(a), 65536)]
                fits = np.concatenate(apart) <= n[a] + n[b] - 2 * needed
                a, b, needed = a[fits], b[fits], needed[fits]
            behind = -(-percent * np.maximum(n[a], n[b]) // 100) - 1
            out.append(np.stack([ids[a], ids[b], np.minimum(n[a] - at[a], n[b] - at[b]) - needed, needed - behind]))
            size += len(a)
            if size > 1_000_000:
                yield summed(np.concatenate(out, 1))
                out, size = [], 0
        if size:
            yield summed(np.concatenate(out, 1))

    def summed(p):
        p = p[:, np.lexsort((p[1], p[0]))]
        first = np.flatnonzero(np.r_[True, (p[:2, 1:] != p[:2, :-1]).any(0)])
        columns = [p[0, first], p[1, first], np.diff(np.r_[first, p.shape[1]]), np.maximum.reduceat(p[2], first), p[3, first]]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["a", "b", "shared", "spare", "least"])

    def work(batches):
        """Whole shingles of about a million rows at once; a batch's last shingle waits for the next."""
        held: list = []
        rows = 0
        for b in batches:
            held.append(b)
            rows += b.num_rows
            if rows >= 1_000_000:
                t = pa.Table.from_batches(held).combine_chunks()
                s = t["shingle"].to_numpy()
                begin = int(np.searchsorted(s, s[-1]))
                if begin:
                    yield from emit(t.slice(0, begin))
                held, rows = t.slice(begin).to_batches(), t.num_rows - begin
        if rows:
            yield from emit(pa.Table.from_batches(held).combine_chunks())

    order = met.repartition("shingle").sortWithinPartitions("shingle", "n", "set_id")
    return arrow_map(order, work, "a long, b long, shared long, spare long, least long")


def likely_pairs(met: DataFrame, spreads: DataFrame, percent: int) -> DataFrame:
    """A few pairs ``(a, b)`` for each set ``b``: with the sets ``a`` that look most like it.

    Within a shingle, each set is set against the one with most shared shingles, which is the
    closest to a group of near copies, and against its neighbours by size. Of those met most often,
    the two with the closest spreads are taken. That joins most of a large group at once.
    """
    ties = met.groupBy("set_id").agg(F.count("*").alias("ties"))

    def pairs_of(ties, begins):
        sizes = np.diff(np.r_[begins, len(ties)])
        group, own = np.repeat(np.arange(len(begins)), sizes), np.arange(len(ties))
        top = np.flatnonzero(ties == np.maximum.reduceat(ties, begins)[group])
        yield top[np.searchsorted(top, begins)][group], own
        for step in (1, 2, 4, 8):
            same = np.flatnonzero(group[:-step] == group[step:])
            yield same, same + step

    found = _meetings(met.join(ties, "set_id"), pairs_of, ["shingle", "n", "at", "set_id", "ties"], percent)
    found = found.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    often = F.slice(F.sort_array(F.collect_list(F.struct("shared", "a")), asc=False), 1, 8)
    close = plausible(found.groupBy("b").agg(F.explode(often).alias("met")).select("met.a", "b"), spreads, percent)
    return close.groupBy("b").agg(F.explode(F.slice(F.sort_array(F.collect_list(F.struct("apart", "a"))), 1, 2)).alias("met")).select("met.a", "b")


def other_pairs(met: DataFrame, spreads: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets in different components that share a prefix shingle and may be similar.

    ``met`` also has each set's ``component`` and ``sketch``. Within a shingle, the sets outside its most
    frequent component are set against all, and pairs are listed only if their sketches are close, which
    few are unless they are similar. Three more filters need no sets: the first shared shingle must leave
    enough to both; as sets share at most what their prefixes share and what lies behind
    the longer rest, the prefixes must share enough; and their spreads must be close.
    """

    def pairs_of(part, begins):
        ends = np.r_[begins[1:], len(part)]
        mixed = np.minimum.reduceat(part, begins) != np.maximum.reduceat(part, begins)
        two = mixed & (ends - begins == 2)
        yield begins[two], begins[two] + 1
        for first, last in zip(begins[mixed & ~two].tolist(), ends[mixed & ~two].tolist()):
            value, count = np.unique(part[first:last], return_counts=True)
            few = np.flatnonzero(part[first:last] != value[count.argmax()]) + first
            rank = np.full(last - first, last)
            rank[few - first] = few
            step = max((1 << 20) // (last - first), 1)  # about a million pairs at once
            for i in range(0, len(few), step):
                own = few[i : i + step]
                a, b = own.repeat(last - first), np.tile(np.arange(first, last), len(own))
                once = (a < rank[b - first]) & (part[a] != part[b])  # two sets of the few meet once
                yield a[once], b[once]

    found = _meetings(met, pairs_of, ["shingle", "n", "at", "set_id", "component"], percent, sketched=True)
    found = found.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "least").agg(F.sum("shared").alias("shared"), F.max("spare").alias("spare"))
    return plausible(found.where("spare >= 0 and shared >= least").select("a", "b"), spreads, percent).select("a", "b")


def plausible(pairs: DataFrame, spreads: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` that their sets' spreads don't rule out, with the differences found as ``apart``."""

    def work(batches):
        for b in batches:
            apart = np.array([_apart(*(np.frombuffer(v.as_buffer(), np.uint8) for v in p)) for p in zip(b.column("x"), b.column("y"))], np.int64)
            total = b.column("total").to_numpy()
            rows = pa.RecordBatch.from_arrays([b.column("a"), b.column("b"), pa.array(apart)], ["a", "b", "apart"])
            yield rows.filter(pa.array(total - apart >= 2 * -(-percent * total // (100 + percent))))

    x = spreads.select(F.col("set_id").alias("a"), F.col("spread").alias("x"), F.col("n").alias("nx"))
    y = spreads.select(F.col("set_id").alias("b"), F.col("spread").alias("y"), F.col("n").alias("ny"))
    return arrow_map(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y", (F.col("nx") + F.col("ny")).alias("total")), work, "a long, b long, apart long")


def similar(pairs: DataFrame, spreads: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` whose sets reach the similarity. Sets are made anew from the ``texts``, for these pairs only."""
    pairs = stored(pairs, "candidate-pairs")

    def sets_of(batches):
        for b in in_parts(batches):
            found = _sets(encoded(b.column("text")), words)
            rows = pa.RecordBatch.from_arrays([b.column("set_id"), pa.array([s.tobytes() for s in found], pa.binary())], ["set_id", "shingles"])
            # Rows that share a key may have different texts.
            yield rows.filter(pa.array([_set_id(s) == k for s, k in zip(found, b.column("set_id").to_pylist())], pa.bool_()))

    def work(batches):
        for b in batches:
            keep = []
            for x, y in zip(b.column("x"), b.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                keep.append(len(np.intersect1d(x, y, assume_unique=True)) >= _needed(len(x), len(y), percent))
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    held = shared_if_small(stored(spreads.select("set_id", "key").join(ids, "set_id"), "candidate-keys"))
    whole = arrow_map(texts.join(held, F.col("doc").eqNullSafe(F.col("key"))).select("set_id", "text"), sets_of, "set_id long, shingles binary")
    sets = stored(whole.dropDuplicates(["set_id"]), "candidate-sets")
    x = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    return stored(arrow_map(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y"), work, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row ``(key, n_shingles, component_id)`` for each row of ``docs``.

    ``n_shingles`` is the number of distinct ``words``-word shingles (a shorter text is one
    shingle). Two documents are linked if their shingle sets' Jaccard similarity is at least
    ``percent`` per cent; ``component_id`` is the smallest key that links lead to, the row's own
    included. Null, empty and blank texts have no shingles and no links; a null key stays null
    unless links lead to another. Rows with one key are told apart by their texts.

    Documents with equal sets are one set throughout. Groups of near copies are first joined by
    a few likely links for each; only pairs between the components found so far are then listed, so
    the work on a group follows its size and not its square, and no pair is left out.
    """
    members, common = shingle_sets(docs, key, text, words)
    met = stored(prefixes(docs, text, words, percent, common), "shared-prefixes")

    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    wanted = members.join(met.select("set_id").distinct(), "set_id", "left_semi")
    spreads = stored(wanted.groupBy("set_id").agg(F.min("key").alias("key"), *[F.first(c).alias(c) for c in ("n", "spread", "sketch")]), "candidate-spreads")

    first = similar(likely_pairs(met, spreads, percent), spreads, texts, words, percent)
    parts = met.join(spreads.select("set_id", "sketch"), "set_id").join(components(first).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    groups = components(first.union(similar(other_pairs(parts, spreads, percent), spreads, texts, words, percent)))

    named = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.when(F.col("n") > 0, F.coalesce("component", "set_id")))
    least = named.where("component is not null").groupBy("component").agg(F.min("key").alias("least"))
    return named.join(least, "component", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("least", "key").alias("component_id"))
