"""Phrases whose words occur together far more often than apart.

Candidates are found with hashes: a phrase can only reach the least number of occurrences if all
its pairs of neighbouring words do (the Apriori rule), so pairs are counted first and longer phrases
only where all their pairs are frequent. Hash collisions can only add candidates. The exact numbers
then come from tries of the candidates, walked by all positions of the texts at once.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from itertools import groupby, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.llm import tries
from vaxlake.llm.bloom import bloom_filter
from vaxlake.llm.frames import arrow_map, batch, in_parts, stored
from vaxlake.llm.text import LOWER, chunks, encoded, mix, powers
from vaxlake.operators.ranking import top_n_per_group

BREAKS = ".,;:!?\n\v\f\r"
#: 0 for letters of words, 1 for what parts words, 2 for what ends a phrase.
KIND = np.zeros(256, np.uint8)
KIND[[9, 32]] = 1
KIND[list(BREAKS.encode())] = 2
#: Phrases whose counts travel together.
BLOCK = 4096
#: Hashes of phrases are counted in parts of their range, told apart by so many first bits.
PART_BITS = 12
TOKEN = re.compile(f"[^ \t{BREAKS}]+|[{BREAKS}]")
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of a few texts: a hash that also depends on the language, the text each is from with a checksum of it, and its place."""

    def __init__(self, texts: list[bytes], langs: np.ndarray):
        self.data = b"\n" + b"\n".join(texts) + b"\n"
        data = LOWER[np.frombuffer(self.data, np.uint8)]
        kind = KIND[data]
        edge = np.flatnonzero(np.diff((kind == 0).view(np.int8)))
        self.start, self.end = edge[::2] + 1, edge[1::2] + 1
        power, inverse = powers(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
        self.owner = np.searchsorted(np.cumsum([1] + [len(t) + 1 for t in texts]), self.start, "right") - 1
        self.hash = mix((total[self.end] - total[self.start]) * inverse[self.start] + langs[self.owner])
        self.tag = np.array([crc32(t) >> 1 for t in texts], np.int32)[self.owner]
        breaks = np.cumsum(kind == 2)[self.start]
        self.joined = breaks[1:] == breaks[:-1]

    def phrases(self, size: int, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first words and hashes of all phrases of ``size`` words of which every ``pair`` is true."""
        on = pair[: max(len(pair) - size + 2, 0)].copy()
        for k in range(1, size - 1):
            on &= pair[k : k + len(on)]
        at = np.flatnonzero(on)
        key = np.full(len(at), np.uint64(size))
        for k in range(size):
            key = key * _BASE + self.hash[at + k]
        return at, mix(key)

    def text(self, at: int, size: int) -> str:
        return b" ".join(self.data[self.start[at] : self.end[at + size - 1]].lower().split()).decode("utf-8", "replace")


def lang_numbers(column: pa.Array) -> np.ndarray:
    """A number for each language name, the same in every task."""
    names = column.dictionary_encode()
    own = [int.from_bytes(blake2b(n.encode(), digest_size=8).digest(), "little") for n in names.dictionary.to_pylist()]
    return np.array(own, np.uint64)[names.indices.to_numpy()]


def words_of(rows: pa.RecordBatch):
    """The words of a batch, a few texts at a time, and the number of the first of these texts."""
    texts, langs = encoded(rows.column("text")), lang_numbers(rows.column("lang"))
    for a, b in chunks(texts):
        yield Words(texts[a:b], langs[a:b]), a


def tagged(key: np.ndarray, tag: np.ndarray) -> np.ndarray:
    """One key for a phrase and the checksum of a text."""
    tag = tag.astype(np.uint64)
    return key ^ tag ^ (tag << np.uint64(32))


def cut(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of ``values`` from each of ``edges`` to the next."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def frequent_keys(rows: DataFrame, sizes: range, least: int, pairs=None) -> DataFrame:
    """``(shard, key, tag)``: size and hash of each phrase that occurs ``least`` times, and the checksum of a text that holds it.

    Only phrases of which all pairs are in the filter ``pairs`` count. Hashes travel in arrays, one for
    each part of their range, as a row for each would fill the executors' memory.
    """
    arrays = pa.schema([("shard", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("tags", pa.binary()), ("counts", pa.binary())])
    frequent = pa.schema([("shard", pa.int32()), ("key", pa.int64()), ("tag", pa.int32())])

    def counted(batches):
        for b in in_parts(batches):
            found: dict[int, list] = {k: [(np.zeros(0, np.uint64), np.zeros(0, np.int32))] for k in sizes}
            for words, _ in words_of(b):
                pair = words.joined
                if pairs:
                    at, key = words.phrases(2, pair)
                    pair = np.zeros(len(pair), bool)
                    pair[at] = pairs.value.holds(2, key)
                for k in sizes:
                    at, key = words.phrases(k, pair)
                    found[k].append((key, words.tag[at]))
            for k in sizes:
                key, tag = map(np.concatenate, zip(*found.pop(k)))
                key, first, n = np.unique(key, return_index=True, return_counts=True)
                part = (key >> np.uint64(64 - PART_BITS)).astype(np.int32)
                edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(key))
                yield batch(arrays, np.full(len(edges) - 1, k, np.int32), part[edges[:-1]], *(cut(x, edges) for x in (key, tag[first], n.astype(np.int32))))

    def added(batches):
        rows = (row for b in in_parts(batches) for row in zip(*(c.to_pylist() for c in b.columns)))
        for (shard, _), own in groupby(rows, key=lambda row: row[:2]):
            _, _, *found = zip(*own)
            key, tag, n = (np.frombuffer(b"".join(x), kind) for x, kind in zip(found, (np.int64, np.int32, np.int32)))
            order = np.argsort(key)
            key, tag, n = key[order], tag[order], n[order]
            first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
            on = np.add.reduceat(n, first, dtype=np.int64) >= least
            yield batch(frequent, np.full(on.sum(), shard, np.int32), key[first[on]], np.minimum.reduceat(tag, first)[on])

    found = arrow_map(rows, counted, "shard int, part int, keys binary, tags binary, counts binary").repartition("shard", "part").sortWithinPartitions("shard", "part")
    return stored(arrow_map(found, added, "shard int, key long, tag int"), "phrase-keys")


def candidates(rows: DataFrame, longest: int, least: int, filter_bytes: int) -> DataFrame:
    """``(id, lang, phrase)``: all phrases of two words or more that occur ``least`` times, perhaps a few others, and their single words.

    A phrase is spelt out only by texts with the checksum kept for it, not by every task that meets it.
    """
    share = rows.sparkSession.sparkContext.broadcast
    known = pairs = frequent_keys(rows, range(2, 3), least)
    if longest > 2:
        known = pairs.union(frequent_keys(rows, range(3, longest + 1), least, share(bloom_filter(pairs, filter_bytes))))
    place = F.col("key").bitwiseXOR(F.col("tag").cast("long")).bitwiseXOR(F.shiftleft(F.col("tag").cast("long"), 32))
    frequent, chosen = share(bloom_filter(known, filter_bytes)), share(bloom_filter(known.select("shard", place.alias("key")), filter_bytes))

    def spelt(batches):
        seen: set[int] = set()
        for b in in_parts(batches):
            langs, out, own = b.column("lang"), [], []
            for words, text in words_of(b):
                pair = words.joined
                for k in range(2, longest + 1):
                    at, key = words.phrases(k, pair)
                    hit = frequent.value.holds(k, key)
                    at, key = at[hit], key[hit]
                    if k == 2:
                        pair = np.zeros(len(pair), bool)
                        pair[at] = True
                    hit = chosen.value.holds(k, tagged(key, words.tag[at]))
                    at, key = at[hit], key[hit]
                    for i, one in zip(at.tolist(), key.tolist()):
                        if one not in seen:
                            seen.add(one)
                            out.append(words.text(i, k))
                            own.append(text + words.owner[i])
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(own, pa.int64())), pa.array(out, pa.string())], ["lang", "phrase"])
            if len(seen) > 1 << 20:
                seen.clear()

    phrases = arrow_map(rows, spelt, "lang string, phrase string").distinct()
    single = F.explode(F.array_append(F.split("phrase", " "), F.col("phrase")))
    return stored(phrases.select("lang", single.alias("phrase")).distinct().withColumn("id", F.monotonically_increasing_id()), "phrases")


def count_phrases(rows: DataFrame, phrases: DataFrame, most: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Exact occurrences of ``phrases`` (with a number ``id`` each) in the texts of their language.

    Returns ``(lang, phrase, f)`` and the number of all words, ``(lang, n)``. One trie holds about
    ``most`` phrases; if there are more, the texts are read once for each trie.
    """
    shards = -(-phrases.count() // most) or 1
    parts = []
    for shard in range(shards):
        own = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(shards)) == shard).toArrow()
        parts.append(count_by_trie(rows, own, shard == 0))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    total = stored(found, "phrase-counts")
    exact = total.where("id is not null").select("id", F.col("n").alias("f")).join(phrases, "id").select("lang", "phrase", "f")
    return exact, total.where("id is null").select("lang", "n")


def count_by_trie(rows: DataFrame, phrases: pa.Table, with_words: bool) -> DataFrame:
    """``(id, n)`` for ``phrases`` (lang, phrase, id) by a shared trie and, ``with_words``, ``(lang, n)`` for all words.

    Each task counts into one array, which it hands on in blocks; equal blocks of all tasks are then added up.
    """
    texts = phrases["phrase"].to_pylist()
    words: dict[str, int] = {}
    numbers = np.fromiter((words.setdefault(w, len(words)) for t in texts for w in t.split(" ")), np.int64)
    size = np.array([t.count(" ") + 1 for t in texts], np.int64)
    trie = tries.build(numbers, size, phrases["lang"].to_pylist(), len(words) or 1)
    shared = rows.sparkSession.sparkContext.broadcast((trie, words | dict.fromkeys(BREAKS, -2), phrases["id"].to_numpy()))
    arrays = pa.schema([("lang", pa.string()), ("block", pa.int64()), ("counts", pa.binary())])
    sums = pa.schema([("lang", pa.string()), ("id", pa.int64()), ("n", pa.int64())])

    def counted(batches):
        trie, words, ids = shared.value
        totals, every = np.zeros(-(-len(ids) // BLOCK) * BLOCK, np.int64), {}
        for b in in_parts(batches):
            table = pa.Table.from_batches([b])
            for lang in b.column("lang").unique().to_pylist():
                texts = encoded(table.filter(pc.equal(table["lang"], lang))["text"])
                for first, last in chunks(texts, 1 << 21):
                    tokens = TOKEN.findall(b"\n".join(texts[first:last]).lower().decode("utf-8", "replace"))
                    numbers = np.fromiter(map(words.get, tokens, repeat(-1)), np.int64, len(tokens))
                    every[lang] = every.get(lang, 0) + int((numbers != -2).sum())
                    trie.count(numbers, lang, totals)
        blocks = totals.reshape(-1, BLOCK)
        at = np.flatnonzero(blocks.any(1))
        yield batch(arrays, pa.nulls(len(at), pa.string()), at, [blocks[i].tobytes() for i in at])
        if with_words:
            yield batch(arrays, list(every), [-1] * len(every), [np.int64(n).tobytes() for n in every.values()])

    def added(batches):
        ids = shared.value[2]
        parts = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("lang", "block", "counts"))))
        for (lang, block), own in groupby(parts, key=lambda row: row[:2]):
            total = sum((np.frombuffer(counts, np.int64) for _, _, counts in own), np.int64(0))
            if lang is None:
                at = np.flatnonzero(total)
                yield batch(sums, pa.nulls(len(at), pa.string()), ids[block * BLOCK + at], total[at])
            else:
                yield batch(sums, [lang], [None], total)

    found = arrow_map(rows, counted, "lang string, block long, counts binary").repartition("lang", "block").sortWithinPartitions("lang", "block")
    return arrow_map(found, added, "lang string, id long, n long")


def scored(exact: DataFrame) -> DataFrame:
    """Each phrase of two words or more with the cut into ``l`` and ``r`` occurrences at which it scores lowest."""
    words = F.split("phrase", " ")
    phrases = exact.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("f").alias("a"), words.alias("w"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.expr("slice(w, 1, cut)"), " ").alias("head"), F.array_join(F.expr("slice(w, cut + 1, size(w))"), " ").alias("tail")
    )
    heads = exact.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = exact.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    score = F.expr("cast(2000000 as decimal(10,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    worst = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst")
    return cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).groupBy("lang", "phrase", "a").agg(worst).select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")


def contained(exact: DataFrame, percent: int) -> DataFrame:
    """Phrases ``(lang, phrase)`` of which a longer one holds ``percent`` of all occurrences."""
    longer = exact.select("lang", F.split("phrase", " ").alias("w"), F.col("f").alias("longer")).where(F.size("w") > 2)
    inner = longer.select("lang", "longer", "w", F.explode(F.sequence(F.lit(2), F.size("w") - 1)).alias("size"))
    inner = inner.select("lang", "longer", "w", "size", F.explode(F.expr("sequence(1, size(w) - size + 1)")).alias("at"))
    most = inner.groupBy("lang", F.array_join(F.expr("slice(w, at, size)"), " ").alias("phrase")).agg(F.max("longer").alias("longer"))
    wide = "decimal(19,0)"
    return exact.join(most, ["lang", "phrase"]).where(F.col("longer").cast(wide) * 100 >= F.col("f").cast(wide) * percent).select("lang", "phrase")


def collocations(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 30, longest: int = 4, percent: int = 80, top: int = 2000, filter_bytes: int = 1 << 25, trie_size: int = 1_000_000
) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    Texts are cut at punctuation and line ends, then at blanks and tabs; A-Z are lower-cased. A phrase
    of 2 to ``longest`` words with ``a >= least`` occurrences scores ``2000000 * a / (l + r)``,
    rounded down, where ``l`` and ``r`` count its first and its other words, at the cut where this
    is lowest. Phrases that mostly, by ``percent``, occur within a longer one are left out.
    Returns ``(lang, rank, phrase, a, l, r, n, score)`` with ``n`` words in the language. Texts without a
    language count as ``und``; null texts are empty; repeated rows count each time.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text is not null")
    exact, words = count_phrases(rows, candidates(rows, longest, least, filter_bytes), trie_size)
    exact = stored(exact.where(F.col("f") >= least), "phrase-counts")
    kept = scored(exact).join(contained(exact, percent), ["lang", "phrase"], "left_anti")
    best = top_n_per_group(kept, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], top, "rank")
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
