"""Finding benchmark items inside documents, with built-in Spark functions only.

A document's text is compared with an item in windows of the item's own size. Windows that hold
at least one of an item's five-word shingles get a SimHash fingerprint. A fingerprint within
``radius`` bits of an item's agrees with it on at least one of ``radius + 1`` blocks of bits, so
joining on blocks finds all of them; the shingles themselves then decide, weighted by how often
each occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxlake.llm.frames import shared_if_small, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """Runs of letters other than white space, with A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), "[ \\t\\n\\x0B\\f\\r]+"), "")


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a costly column that later expressions use many times. Spark would copy the
    expression into each use; it doesn't across an explode, here of one element."""
    return df.withColumn(name, F.explode(F.array(value)))


def with_word_hashes(df: DataFrame, text: str) -> DataFrame:
    return with_once(df, "_words", F.transform(words(text), lambda w: F.xxhash64(w)))


def shingle(word: Column, at: Column, n: int) -> Column:
    """A hash of ``word``, the one at place ``at`` of ``_words``, and the ``n - 1`` words after it."""
    return F.xxhash64(word, *[F.get("_words", at + k) for k in range(1, n)])


def with_shingles(df: DataFrame, text: str, n: int) -> DataFrame:
    """``df`` with a hash of each ``n`` words in a row, in order, as ``shingles``."""
    hashed = with_word_hashes(df, text)
    count = F.greatest(F.size("_words") - (n - 1), F.lit(0))
    own = F.transform(F.slice("_words", F.lit(1), count), lambda w, i: shingle(w, i, n))
    return with_once(hashed, "shingles", own).drop("_words")


def placed_shingles(df: DataFrame, text: str, n: int) -> DataFrame:
    """``df`` with a row for each of its ``shingles`` and its place, as ``at`` and ``shingle``.

    Each word gets its row before shingles are hashed, as Spark compiles that for rows but not within arrays.
    """
    placed = with_word_hashes(df, text).select("*", F.posexplode("_words").alias("at", "_word")).where(F.col("at") <= F.size("_words") - n)
    return placed.withColumn("shingle", shingle(F.col("_word"), F.col("at"), n)).drop("_words", "_word")


def fingerprint(shingles: Column) -> Column:
    """The 64-bit SimHash of an array of hashes: each bit as most of them have it.

    Bits 32 apart are counted in the two halves of one number.
    """

    def bits(h: Column, by: Column, mask: int) -> Column:
        return F.call_function("shiftrightunsigned", h, by).bitwiseAND(F.lit(mask))

    zero = F.lit(0).cast("long")
    pairs = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda bit: F.aggregate(shingles, zero, lambda total, h: total + bits(h, bit, 0x100000001)))
    most = F.size(shingles) / 2

    def halves(pair: Column, bit: Column) -> Column:
        low = F.when(bits(pair, F.lit(0), 0xFFFFFFFF) > most, F.lit(1).cast("long")).otherwise(zero)
        high = F.when(bits(pair, F.lit(32), 0xFFFFFFFF) > most, F.lit(1 << 32)).otherwise(zero)
        return F.call_function("shiftleft", low + high, bit)

    return F.aggregate(F.transform(pairs, halves), zero, lambda mark, part: mark.bitwiseOR(part))


def blocks(mark: str, radius: int) -> Column:
    """The fingerprint's ``radius + 1`` blocks of bits, numbered."""
    n = radius + 1
    cuts = [64 * k // n for k in range(n + 1)]
    return F.array(*[F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(mark, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits")) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def counted(shingles: str) -> Column:
    """Each hash made different from its earlier occurrences, so that a set keeps all of them."""
    return F.transform(shingles, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(shingles, F.lit(1), i), lambda o: o == h))))


def crowded(hits: Column, size: Column, least: Column) -> Column:
    """Where windows of ``size`` places begin that hold at least ``least`` of ``hits``, places in ascending order."""

    def around(first: Column, i: Column) -> Column:
        last = F.get(hits, i + least - 1)
        return F.when(last - first < size, F.sequence(last - size + 1, first)).otherwise(F.array().cast("array<int>"))

    return F.array_distinct(F.flatten(F.transform(hits, around)))


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", n: int = 5, similarity: float = 0.8, radius: int = 15,
) -> DataFrame:
    """One row ``(key, item, start, similarity)`` for each document and each item that it holds.

    An item is held if some window of as many words, or the whole of a shorter text, has a weighted Jaccard similarity of at
    least ``similarity`` with it, over ``n``-word shingles and their numbers of occurrences, and
    a fingerprint at most ``radius`` bits away. ``start`` is the word at which the most similar
    window begins (the first of equals). Null and empty texts hold nothing, and items of fewer than
    ``n`` words are in no document, as such short phrases occur by themselves. Rows that share a key are
    reported as one document, those with null keys too.
    """
    items = with_shingles(benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("_text")), "_text", n).where(F.size("shingles") > 0)
    items = items.withColumn("m", F.size("shingles")).withColumn("mark", fingerprint(F.col("shingles"))).withColumn("own", counted("shingles"))
    items = stored(items.select("item", "m", "mark", "own", "shingles"), "benchmark-items")

    plain = docs.select(F.col(key).alias("doc"), F.col(text).alias("_text"))
    at = placed_shingles(plain, "_text", n).select("doc", "at", "shingle")
    telling = shared_if_small(items.select(F.explode("shingles").alias("shingle"), "m").distinct())
    hits = at.join(telling, "shingle").groupBy("doc", "m").agg(F.array_sort(F.collect_set("at")).alias("hits"))
    # A window shares at most its hits with an item, so fewer of them can't make it similar enough.
    hits = hits.where(F.size("hits") / F.col("m") >= similarity)
    hits = stored(hits.groupBy("doc").agg(F.collect_list(F.struct("m", "hits")).alias("sizes")).withColumnRenamed("doc", "held"), "benchmark-hits")

    near = with_shingles(plain.join(hits, F.col("doc").eqNullSafe(F.col("held"))), "_text", n).select("doc", "shingles", F.explode("sizes").alias("size"))
    last = F.greatest(F.size("shingles") - F.col("size.m"), F.lit(0))
    both = F.least(F.size("shingles"), F.col("size.m")) + F.col("size.m")
    # The similarity is shared / (both - shared). A little less is asked for, so that rounding rules out nothing.
    least = F.greatest(F.ceil(both * (similarity / (1 + similarity)) - 1e-6).cast("int"), F.lit(1))
    starts = crowded(F.col("size.hits"), F.col("size.m"), least)
    windows = near.select("doc", "shingles", F.col("size.m").alias("m"), F.explode(F.filter(starts, lambda s: (s >= 0) & (s <= last))).alias("start"))
    windows = with_once(windows, "window", F.slice("shingles", F.col("start") + 1, F.col("m"))).select("doc", "m", "start", "window")
    windows = with_once(windows, "mark", fingerprint(F.col("window")))

    filed = items.select("item", "m", "own", F.col("mark").alias("item_mark"), F.explode(blocks("mark", radius)).alias("b")).select("item", "m", "own", "item_mark", "b.*")
    cut = windows.withColumn("b", F.explode(blocks("mark", radius))).select("doc", "m", "start", "window", "mark", "b.*")
    apart = F.col("mark").bitwiseXOR(F.col("item_mark"))
    # Pairs that agree on several blocks are taken at the first of these.
    first = F.array_position(F.transform(blocks("_apart", radius), lambda b: b["bits"] == 0), True) - 1
    close = cut.join(shared_if_small(filed), ["m", "block", "bits"]).withColumn("_apart", apart).where((F.bit_count("_apart") <= radius) & (first == F.col("block")))
    shared = with_once(close, "shared", F.size(F.array_intersect(counted("window"), "own")))
    found = shared.withColumn("similarity", F.col("shared") / (F.size("window") + F.col("m") - F.col("shared"))).where(F.col("similarity") >= similarity)
    best = found.groupBy("doc", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
    return best.select(F.col("doc").alias(key), F.col("item").alias(item), (-F.col("best.back")).alias("start"), F.col("best.similarity").alias("similarity"))
