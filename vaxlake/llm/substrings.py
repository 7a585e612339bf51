"""Removing passages that repeat anywhere in a corpus, byte for byte.

A string of ``length`` bytes is removed wherever it also starts earlier. Equal strings are found
on a Burrows-Wheeler transform of the places where text repeats: all intervals of suffixes that
share a prefix are extended backwards by one letter at a time, shortest prefixes first, until
they have ``length`` letters; suffixes that still share an interval then start with equal strings.

To bring equal strings together, each is filed under the seed with the smallest hash among its
32-byte seeds, which equal strings have in common. Neighbouring strings mostly have the same
seed and form one run of text, the unit that is moved. Only seeds that several places have are
looked at; equal runs are folded first, so the transform holds each different run once. Where a
seed has very many different runs, their single strings are folded in the same way instead.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from vaxlake.llm.frames import arrow_map, in_parts, stored
from vaxlake.llm.text import CHUNK, mix, powers

SEED = 32
#: A run's place packs a mark of its text (for rows that share a key), where it starts, and its number of strings.
_MARK, _START, _COUNT = 24, 32, 7
#: Different runs of one seed that are transformed together; with more, each string is folded by itself.
CROWD = 10_000
#: Runs in one transform, unless one seed has more: few enough for its arrays to stay in the processor's cache.
BLOCK = 800


def runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of the strings in ``data`` that share their smallest seed: seed hash, hash of the run's text, first string, number of strings."""
    m = len(data)
    power, inverse = powers(m + 1)
    total = np.zeros(m + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:m], out=total[1:])
    seeds = mix((total[SEED:] - total[:-SEED]) * inverse[: m - SEED + 1])
    bits = np.uint64(m.bit_length())
    least = (seeds >> bits << bits) | np.arange(len(seeds), dtype=np.uint64)
    width, have = length - SEED + 1, 1
    while 2 * have <= width:
        least, have = np.minimum(least[:-have], least[have:]), 2 * have
    if have < width:
        least = np.minimum(least[: have - width], least[width - have :])
    at = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    first = np.r_[0, np.flatnonzero(at[1:] != at[:-1]) + 1]
    count = np.diff(np.r_[first, len(at)])
    end = first + count + length - 1
    content = mix(((total[end] - total[first]) * inverse[first]) ^ count.astype(np.uint64))
    return seeds[at[first]], content, first, count


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffixes of ``text`` in order, by doubling the compared prefix among those still equal."""
    n = len(text)
    bits = np.uint64(n.bit_length())
    letters, value = np.unique(text, return_inverse=True)
    value = value.astype(np.uint64) + np.uint64(1)
    each = int(len(letters)).bit_length()
    size = max(1, (63 - int(bits)) // each)
    key = np.zeros(n, np.uint64)
    padded = np.r_[value, np.zeros(size, np.uint64)]
    for k in range(size):
        key = (key << np.uint64(each)) | padded[k : k + n]
    low = np.uint64((1 << int(bits)) - 1)
    key = np.sort((key << bits) | np.arange(n, dtype=np.uint64))
    order = (key & low).astype(np.int64)
    new = np.r_[True, (key[1:] >> bits) != (key[:-1] >> bits)]
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    open_ = np.flatnonzero(~(new & np.r_[new[1:], True]))
    while len(open_):
        own = order[open_]
        group = rank[own]
        key = (group.astype(np.uint64) << (bits + bits)) | (rank[np.minimum(own + size, n)].astype(np.uint64) << bits)
        place = np.argsort(key, kind="stable") if 3 * int(bits) > 64 else None
        if place is None:
            mixed = np.sort(key | np.arange(len(own), dtype=np.uint64))
            place = (mixed & low).astype(np.int64)
        key, own = key[place], own[place]
        order[open_] = own
        new = np.r_[True, key[1:] != key[:-1]]
        rank[own] = np.maximum.accumulate(np.where(new, open_, 0)) + 1
        open_ = open_[~(new & np.r_[new[1:], True])]
        size *= 2
    return order


def starts_earlier(text: np.ndarray, length: int) -> np.ndarray:
    """For each position of ``text``, whether its next ``length`` letters also start further left.

    Zeros separate texts; strings with a zero never count.
    """
    n = len(text)
    order = suffix_order(text)
    row = np.empty(n + 1, np.int32)
    row[order] = np.arange(n)
    row[n] = 0
    letter = text[order]
    # Extending backwards by a letter, rows with that letter before them keep their order. Row i
    # of the extended strings comes from row source[i]; it starts an interval if the row before
    # it has another letter or comes from another interval.
    source = row[order + 1]
    begins = np.r_[True, letter[1:] != letter[:-1]] | (letter == 0)
    shared = np.flatnonzero(~begins)
    left, right = source[shared - 1], source[shared]
    for _ in range(length - 1):
        interval = np.cumsum(begins, dtype=np.int32)
        apart = interval[left] != interval[right]
        if not apart.any():
            break
        begins[shared[apart]] = True
        stay = ~apart
        shared, left, right = shared[stay], left[stay], right[stay]
    whole = np.zeros(n, bool)
    zero = np.r_[np.flatnonzero(text == 0), n]
    whole[:] = zero[np.searchsorted(zero, np.arange(n))] - np.arange(n) >= length
    first = np.minimum.reduceat(order, np.flatnonzero(begins))
    found = np.zeros(n, bool)
    found[order] = first[np.cumsum(begins) - 1] < order
    return found & whole


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (place >> _COUNT) & ((1 << _START) - 1), place & ((1 << _COUNT) - 1)


def _grouped(batches, column: str, size: int):
    """Tables of whole groups of equal ``column`` values in sorted batches, of about ``size`` rows or one group."""

    def parts(t: pa.Table):
        value = t[column].to_numpy()
        edges = np.r_[np.flatnonzero(value[1:] != value[:-1]) + 1, len(value)]
        start = 0
        while start < len(value):
            end = int(edges[min(np.searchsorted(edges, start + size), len(edges) - 1)])
            yield t.slice(start, end - start).combine_chunks()
            start = end

    held: list[pa.RecordBatch] = []
    rows = 0
    for b in batches:
        held.append(b)
        rows += b.num_rows
        if rows >= size:
            t = pa.Table.from_batches(held).combine_chunks()
            value = t[column].to_numpy()
            cut = int(np.searchsorted(value, value[-1]))
            yield from parts(t.slice(0, cut))
            held, rows = t.slice(cut).to_batches(), t.num_rows - cut
    if rows:
        yield from parts(pa.Table.from_batches(held).combine_chunks())


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """``(key, place)`` of runs of strings that all start earlier. ``docs`` has ``key``, ``mark`` and ``text``."""
    kind = docs.schema["key"].dataType.simpleString()

    def seeded(batches):
        for b in in_parts(batches):
            owner, seed, content, place = [], [], [], []
            for i, (t, mark) in enumerate(zip(b.column("text").to_pylist(), b.column("mark").to_pylist())):
                data = np.frombuffer((t or "").encode("utf-8", "surrogatepass"), np.uint8)
                for at in range(0, len(data) - length + 1, CHUNK):
                    s, c, first, count = runs(data[at : at + CHUNK + length - 1], length)
                    owner.append(np.full(len(s), i))
                    seed.append(s)
                    content.append(c)
                    place.append((mark << (_START + _COUNT)) | ((first + at) << _COUNT) | count)
            if owner:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(seed).view(np.int64)), pa.array(np.concatenate(content).view(np.int64)), b.column("key").take(pa.array(np.concatenate(owner))), pa.array(np.concatenate(place))], ["seed", "content", "key", "place"])

    def folded(batches):
        """Equal runs after the first are repeats. First runs are compared if another run has their
        seed. Each batch's last first run waits for the next one."""
        held, tie = None, False
        for b in batches:
            t = pa.Table.from_batches([b] if held is None else [held, b]).combine_chunks()
            s, c = t["seed"].to_numpy(), t["content"].to_numpy()
            new = np.r_[True, (s[1:] != s[:-1]) | (c[1:] != c[:-1])]
            first = pa.array(np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)))
            itself = pc.equal(t["key"], t["key"].take(first)).combine_chunks().fill_null(False).to_numpy(zero_copy_only=False)
            itself |= t["key"].is_null().to_numpy() & t["key"].take(first).is_null().to_numpy()
            place = t["place"].to_numpy()
            # A repeated row's runs are at the first one's place, not after it.
            yield from told(t.filter(pa.array(~new & ~(itself & (place == place[first])))), False)
            t = t.filter(pa.array(new)).combine_chunks()
            s = t["seed"].to_numpy()
            before = np.r_[tie, s[1:] == s[:-1]]
            yield from told(t.slice(0, len(s) - 1).filter(pa.array(before[:-1] | before[1:])), True)
            held, tie = t.slice(len(s) - 1).to_batches()[0], bool(before[-1])
        if held is not None and tie:
            yield from told(pa.Table.from_batches([held]), True)

    def told(t, compare):
        t = t.select(["seed", "key", "place"]).append_column("compare", pa.array(np.full(t.num_rows, compare)))
        return t.to_batches()

    seeds = arrow_map(docs.select("key", "mark", "text"), seeded, f"seed long, content long, key {kind}, place long")
    order = seeds.repartition("seed").sortWithinPartitions("seed", "content", "key", "place")
    found = stored(arrow_map(order, folded, f"seed long, key {kind}, place long, compare boolean"), "repeated-runs")
    compared = found.where("compare")
    crowded = compared.groupBy("seed").count().where(F.col("count") > CROWD).select("seed", F.lit(True).alias("crowded"))
    mark = F.shiftrightunsigned("place", _START + _COUNT).alias("mark")
    by_doc = compared.join(crowded, "seed", "left").groupBy("key", mark).agg(F.collect_list(F.struct("seed", "place", "crowded")).alias("runs"))
    texts = docs.alias("d").join(by_doc.alias("r"), F.expr("d.key <=> r.key and d.mark = r.mark")).select("d.key", "text", "runs")

    def cut(batches):
        for b in batches:
            for i in range(b.num_rows):
                data = b.column("text")[i].as_py().encode("utf-8", "surrogatepass")
                marked = b.column("runs")[i].values.flatten()
                seed, place = (marked[k].to_numpy() for k in (0, 1))
                first, count = _unpack(place)
                alone = marked[2].is_valid().to_numpy(zero_copy_only=False)
                text = [data[a : a + n + length - 1] for a, n in zip(first[~alone].tolist(), count[~alone].tolist())]
                old, seed, head = seed[alone], list(seed[~alone]), list(place[~alone])
                content = [0] * len(seed)
                for o, p, a, n in zip(old.tolist(), place[alone].tolist(), first[alone].tolist(), count[alone].tolist()):
                    own = np.frombuffer(data[a : a + n + length - 1], np.uint8)
                    power, inverse = powers(len(own) + 1)
                    total = np.r_[np.uint64(0), np.cumsum((own.astype(np.uint64) + np.uint64(1)) * power[: len(own)])]
                    seed += list(mix((total[length:] - total[:-length]) * inverse[:n] + np.uint64(1)).view(np.int64))
                    head += [(p - n) + (k << _COUNT) + 1 for k in range(n)]
                    content += [o] * n
                    text += [None] * n
                yield pa.RecordBatch.from_arrays([pa.array(np.array(seed, np.int64)), pa.array(np.array(content, np.int64)), b.column("key").take(pa.array(np.full(len(seed), i))), pa.array(np.array(head, np.int64)), pa.array(text, pa.binary())], ["seed", "content", "key", "place", "text"])

    def once(batches):
        """A repeated row sends each run again, at the same place: only the first is taken."""
        last = None
        for b in batches:
            if b.num_rows:
                t = pa.Table.from_batches([b] if last is None else [last, b]).combine_chunks()
                again = np.ones(t.num_rows - 1, bool)
                for name in ("seed", "place"):
                    value = t[name].to_numpy()
                    again &= value[1:] == value[:-1]
                code = pc.dictionary_encode(t["key"], null_encoding="encode").combine_chunks().indices.to_numpy()
                again &= code[1:] == code[:-1]
                new = np.r_[np.full(int(last is None), True), ~again]
                yield b.filter(pa.array(new))
                last = b.slice(b.num_rows - 1)

    def transformed(batches):
        for t in _grouped(once(batches), "seed", BLOCK):
            joined = b"\0".join(t["text"].to_pylist())
            size = pc.binary_length(t["text"]).to_numpy().astype(np.int64)
            text = np.frombuffer(joined, np.uint8).astype(np.uint16) + np.uint16(1)
            begin = np.cumsum(size + 1) - size - 1
            text[begin[1:] - 1] = 0
            found = starts_earlier(text, length)
            edge = np.flatnonzero(np.diff(np.r_[False, found, False].view(np.int8)))
            first, count = edge[::2], edge[1::2] - edge[::2]
            if len(first):
                own = np.searchsorted(begin, first, "right") - 1
                place = t["place"].to_numpy()[own]
                start, _ = _unpack(place)
                mark = place >> (_START + _COUNT)
                place = (mark << (_START + _COUNT)) | ((start + first - begin[own]) << _COUNT) | count
                yield pa.RecordBatch.from_arrays([t["key"].combine_chunks().take(pa.array(own)), pa.array(place)], ["key", "place"])

    def settled(batches):
        """Strings of crowded seeds come first, without their text: equal ones are folded as they stream by, like runs."""
        batches, rest = iter(batches), []

        def strings():
            for b in batches:
                n = b.column("text").null_count
                if n:
                    yield b.slice(0, n)
                if n < b.num_rows:
                    rest.append(b.slice(n))
                    return

        for b in folded(strings()):
            repeats = b.filter(pc.invert(b.column("compare")))
            if repeats.num_rows:
                yield repeats.select(["key", "place"])
        yield from transformed(chain(rest, batches))

    near = arrow_map(texts, cut, f"seed long, content long, key {kind}, place long, text binary")
    near = near.repartition("seed").sortWithinPartitions(F.col("text").isNotNull(), "seed", "content", "key", "place")
    near = arrow_map(near, settled, f"key {kind}, place long")
    return found.where("not compare").select("key", "place").union(near)


def text_mark(text: str) -> Column:
    return F.coalesce(F.xxhash64(text), F.lit(0)).bitwiseAND(F.lit((1 << _MARK) - 1)).alias("mark")


def without_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``docs`` with the ``kept`` bytes of each text and the ``removed`` spans ``(start, end)``.

    A byte is removed if a string of ``length`` bytes that covers it also starts earlier in the
    corpus: in a row with a smaller key, or further left in the same text. Strings are judged on
    the texts as given, and don't cross from one text to the next. Null texts count as empty.
    Of rows that share a key, those with equal texts are one text and get one result; others are
    ordered by a hash. Null keys come first. Columns named ``kept`` or ``removed`` are replaced.
    """
    if not SEED < length < SEED + (1 << _COUNT):
        raise ValueError(f"length must lie between {SEED + 1} and {SEED + (1 << _COUNT) - 1} bytes")
    plain = docs.drop("kept", "removed")
    keyed = docs.select(F.col(key).alias("key"), text_mark(text), F.col(text).alias("text"))
    mark = F.shiftrightunsigned("place", _START + _COUNT).alias("mark")
    spans = repeated_runs(keyed, length).groupBy("key", mark).agg(F.collect_list("place").alias("_places"))
    spans = spans.select(F.col("key").alias("_key"), F.col("mark").alias("_mark"), "_places")
    both = plain.withColumn("_of", text_mark(text)).join(spans, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_of") == F.col("_mark")), "left").drop("_key", "_mark", "_of")

    def trimmed(batches):
        for b in batches:
            kept, removed = [], []
            for t, places in zip(b.column(text).to_pylist(), b.column("_places")):
                data = (t or "").encode("utf-8", "surrogatepass")
                if places.is_valid:
                    first, count = _unpack(places.values.to_numpy())
                    change = np.zeros(len(data) + 1, np.int64)
                    np.add.at(change, first, 1)
                    np.add.at(change, first + count + length - 1, -1)
                    gone = np.cumsum(change)[:-1] > 0
                    edge = np.flatnonzero(np.diff(np.r_[False, gone, False].view(np.int8)))
                    removed.append([{"start": a, "end": z} for a, z in zip(edge[::2].tolist(), edge[1::2].tolist())])
                    kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
                else:
                    removed.append([])
                    kept.append(data)
            keep = [i for i, n in enumerate(b.schema.names) if n != "_places"]
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*(b.column(i) for i in keep), pa.array(kept, pa.binary()), spans], [*(b.schema.names[i] for i in keep), "kept", "removed"])

    span = ArrayType(StructType().add("start", LongType()).add("end", LongType()))
    return arrow_map(both, trimmed, StructType([*plain.schema.fields]).add("kept", BinaryType()).add("removed", span))
