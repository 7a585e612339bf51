"""Grouping spelling variants: each rare word with the common word that is one edit away.

Comparing all words of a vocabulary with each other doesn't scale. Here each word's possible edits
are made and looked up in small Bloom filters of the vocabulary, one for each word length, that
every task holds. Only the few edits that may be words are joined with the vocabulary, which
removes the filters' errors: the result is exact whatever the filters' size.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.llm.bloom import Bloom, bloom_filter
from vaxlake.llm.frames import arrow_map, stored
from vaxlake.llm.text import mix, powers

#: Letters of words, A-Z lower-cased.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
#: Word lengths from this one on share a filter.
LONGEST_SHARD = 64


def lowered(text: str) -> str:
    """``text`` with A-Z in lower case and all else as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, *, text: str = "text", letters: str = LETTERS, shortest: int = 6, least: int = 5) -> DataFrame:
    """``(word, n)`` for each maximal run of ``letters`` with at least ``shortest`` of them and ``least`` occurrences."""
    pattern = re.compile(f"[{re.escape(letters)}]{{{shortest},}}")

    def counted(batches):
        seen: Counter = Counter()
        for b in batches:
            for t in b.column("text").to_pylist():
                seen.update(pattern.findall(lowered(t)))
                if len(seen) > 1 << 19:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": pa.array(seen.values(), pa.int64())})
                    seen.clear()
        if seen:
            yield pa.RecordBatch.from_pydict({"word": list(seen), "n": pa.array(seen.values(), pa.int64())})

    rows = docs.select(F.col(text).alias("text")).where("text is not null")
    return arrow_map(rows, counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def by_length(words: list[str], most: int = 2048):
    """For groups of at most ``most`` words of one length: their places in ``words``, and their letters' codes as a table."""
    size = np.array([len(w) for w in words], np.int64)
    order = np.argsort(size, kind="stable")
    cuts = np.flatnonzero(np.diff(size[order])) + 1
    for own in np.split(order, cuts):
        for at in range(0, len(own), most):
            part = own[at : at + most]
            codes = np.frombuffer("".join(words[i] for i in part).encode("utf-32-le", "surrogatepass"), np.uint32)
            yield part, codes.reshape(len(part), -1).astype(np.uint64)


def word_keys(codes: np.ndarray) -> np.ndarray:
    """Each row's sum of letters times powers of a base, before mixing: an edit changes it in one step."""
    return (codes * powers(codes.shape[1])[0]).sum(1, dtype=np.uint64)


def shard_of(length: int) -> int:
    return min(length, LONGEST_SHARD)


def possible_edits(words: list[str], known: Bloom, letters: str = LETTERS) -> tuple[list[int], list[str]]:
    """Edits of ``words`` that ``known`` may hold: the word's place and the edited word.

    Deletions and replacements by a later letter are enough: every pair of words that are one
    edit apart differs by one of these from one of its sides.
    """
    alphabet = np.array(sorted(map(ord, letters)), np.uint64)
    places, edited = [], []
    for part, codes in by_length(words):
        length = codes.shape[1]
        power, inverse = powers(length + 1)
        weighted = codes * power[:length]
        whole = weighted.sum(1, dtype=np.uint64)
        before = np.zeros(len(part), np.uint64)
        for i in range(length):
            after = whole - before - weighted[:, i]
            shorter = known.holds(shard_of(length - 1), mix(before + after * inverse[1]))
            if i:
                shorter &= codes[:, i] != codes[:, i - 1]
            for r in np.flatnonzero(shorter):
                word = words[part[r]]
                places.append(int(part[r]))
                edited.append(word[:i] + word[i + 1 :])
            changed = mix((whole - weighted[:, i])[:, None] + alphabet[None, :] * power[i])
            hit = known.holds(shard_of(length), changed) & (alphabet[None, :] > codes[:, i, None])
            for r, c in np.argwhere(hit):
                word = words[part[r]]
                places.append(int(part[r]))
                edited.append(word[:i] + chr(int(alphabet[c])) + word[i + 1 :])
            before += weighted[:, i]
    return places, edited


def near_words(vocabulary: DataFrame, letters: str = LETTERS, filter_bytes: int = 1 << 25) -> DataFrame:
    """Every pair of words one inserted, deleted or replaced letter apart, in both directions: ``(word, near, near_n)``."""

    def keyed(batches):
        for b in batches:
            words = b.column("word").to_pylist()
            shard, key = np.zeros(len(words), np.int32), np.zeros(len(words), np.uint64)
            for part, codes in by_length(words):
                shard[part] = shard_of(codes.shape[1])
                key[part] = mix(word_keys(codes))
            yield pa.RecordBatch.from_pydict({"shard": shard, "key": key.view(np.int64)})

    known = bloom_filter(arrow_map(vocabulary.select("word"), keyed, "shard int, key long"), filter_bytes)
    shared = vocabulary.sparkSession.sparkContext.broadcast(known)

    def probed(batches):
        for b in batches:
            for at in range(0, b.num_rows, 4096):
                rows = b.slice(at, 4096)
                places, edited = possible_edits(rows.column("word").to_pylist(), shared.value, letters)
                own = rows.take(pa.array(places, pa.int64()))
                yield pa.RecordBatch.from_arrays([own.column("word"), own.column("n"), pa.array(edited, pa.string())], ["word", "n", "edit"])

    cores = vocabulary.sparkSession.sparkContext.defaultParallelism
    spread = vocabulary.select("word", "n").repartition(max(cores, vocabulary.rdd.getNumPartitions()))
    edits = arrow_map(spread, probed, "word string, n long, edit string")
    both = edits.join(vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    return both.selectExpr("inline(array(named_struct('word', word, 'near', edit, 'near_n', edit_n), named_struct('word', edit, 'near', word, 'near_n', n)))")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``(word, form)`` from word to word ends, without circles.

    Every round doubles the steps taken, so a chain of n words takes about log2(n) rounds.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if not links.where("moved").limit(1).count():
            return links.select("word", "root")
        links = links.drop("moved")


def spelling_variants(
    docs: DataFrame, *, text: str = "text", letters: str = LETTERS, shortest: int = 6, least: int = 5, times: int = 5, filter_bytes: int = 1 << 25
) -> DataFrame:
    """Every word of ``docs`` with the more common word that it is probably a misspelling of.

    One row ``(word, form, root, n, n_near, form_n)`` for each word with at least ``shortest``
    letters and ``least`` occurrences ``n``. Two words are near if one edit of one letter leads from
    one to the other; ``n_near`` counts them. ``form`` is the most frequent near word (the first in
    code-point order among equals) if it occurs at least ``times`` times as often, else null;
    ``root`` is where following forms ends, the word itself if it has none. Null and empty texts
    have no words, repeated rows count each time, and without words there are no rows.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, or forms could lead in circles")
    vocabulary = stored(count_words(docs, text=text, letters=letters, shortest=shortest, least=least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(vocabulary, letters, filter_bytes).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    formed = F.col("n") * times <= -F.col("best.less")
    words = stored(
        vocabulary.join(near, "word", "left").select(
            "word", F.when(formed, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, -F.col("best.less")).alias("form_n")
        ),
        "variants",
    )
    roots = last_forms(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
