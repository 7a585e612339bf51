"""Scoring texts with a word bigram model by deleted interpolation (Jelinek and Mercer, 1980).

The probability of a word mixes three estimates: all words alike, the word's share of the
corpus, and its share of what follows the word before it. How far each is trusted depends on
how often that earlier word was seen. The weights come from expectation-maximisation on
held-out counts: each occurrence is predicted from the counts without it.

Most pairs of words are rare, so a table of them is larger than the texts. Texts are therefore
handled in chunks: each chunk lists the hashes of its words and pairs once, sorted, and gets their
counts in the whole corpus back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxlake.llm.frames import arrow_map, batch, stored, stored_in_buckets
from vaxlake.llm.text import CHUNK, chunks, encoded, mix, word_hashes

#: Stand for a text's start and end among the word hashes.
START, END = np.uint64(0), np.uint64(1)
WORDS, PAIRS = 0, 1
#: Bytes of a hash that are sent; which share of all hashes it belongs to tells some more bits.
SENT = 6
_BASE = np.uint64(0x9E3779B97F4A7C15)


def chunked(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """``rows`` stored with the number ``chunk`` of a run of about ``size`` bytes of text, and how many shares the hashes are dealt into.

    The rows are stored in buckets by chunk, so joining something to the chunks leaves the texts where they are.
    """
    total = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    shares = int(min(max(2 * total // size, 16), 1 << 15))

    def numbered(batches):
        for b in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(b.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array((uuid4().int >> 66) + ends // size)], [*b.schema.names, "chunk"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return stored_in_buckets(arrow_map(rows, numbered, f"{kinds}, chunk long"), "chunk", shares, "text-chunks"), shares


def ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``values`` in order, and the place of each value among them."""
    order = np.argsort(values)
    values = values[order]
    new = np.diff(values, prepend=~values[:1]) != 0
    at = np.empty(len(values), np.int32)
    at[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return values[new], at


class Tokens:
    """The tokens of a chunk's texts, one end after each text's words, and the chunk's different words and pairs.

    Only places among the words and pairs are kept for all tokens; what is worked out for each token is so for a run of texts at a time.
    """

    def __init__(self, texts: list[bytes], shares: int):
        own, sizes = {WORDS: [np.zeros(0, np.uint64)], PAIRS: [np.zeros(0, np.uint64)]}, [np.zeros(0, np.int64)]
        low = np.uint64(8 * SENT)
        for i, j in chunks(texts):
            found, first = word_hashes(texts[i:j])
            word = np.insert(found, first[1:], END)
            sizes.append(np.diff(first) + 1)
            before = np.r_[START, word[:-1]]
            before[np.cumsum(sizes[-1]) - sizes[-1]] = START
            for kind, key in ((WORDS, word), (PAIRS, before * _BASE + mix(word))):
                key = mix(key + np.uint64(kind))
                share = ((key >> low) * np.uint64(shares)) >> np.uint64(64 - 8 * SENT)
                own[kind].append(share << low | key & np.uint64((1 << 8 * SENT) - 1))
        self.size = np.concatenate(sizes)
        self.first = np.cumsum(self.size) - self.size
        self.keys, self.at = {}, {}
        for kind in (WORDS, PAIRS):
            self.keys[kind], self.at[kind] = ranked(np.concatenate(own.pop(kind)))

    def runs(self, counts: dict[int, np.ndarray], n_texts: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of texts, each with where its texts begin and the counts of each token, of the word before it and of both together."""
        edges = [*np.flatnonzero(np.diff(self.first // CHUNK, prepend=-1)), len(self.first)]
        for i, j in zip(edges, edges[1:]):
            own = slice(self.first[i], self.first[j - 1] + self.size[j - 1])
            first = self.first[i:j] - own.start
            count, both = (counts[kind][self.at[kind][own]] for kind in (WORDS, PAIRS))
            context = np.r_[0, count[:-1]]
            context[first] = n_texts
            yield slice(i, j), first, count, context, both


def corpus_counts(texts: DataFrame, shares: int) -> DataFrame:
    """``(chunk, kind, share, counts, total, types)``: how often each word and pair of a chunk occurs in all training texts.

    ``counts`` go by the sorted hashes of the chunk that are in the share. A row without a chunk
    has the ``total`` of a share's counts and the number of its ``types`` that have any.
    """
    asked = pa.schema([("kind", pa.int32()), ("share", pa.int32()), ("chunk", pa.int64()), ("hashes", pa.binary()), ("own", pa.binary())])
    given = pa.schema([("chunk", pa.int64()), ("kind", pa.int32()), ("share", pa.int32()), ("counts", pa.binary()), ("total", pa.int64()), ("types", pa.int64())])

    def ask(rows: pa.Table) -> pa.Table:
        tokens = Tokens(encoded(rows["text"]), shares)
        learn = np.repeat(rows["learn"].to_numpy(), tokens.size)
        out = []
        for kind, keys in tokens.keys.items():
            own = np.bincount(tokens.at[kind][learn], minlength=len(keys)).astype(np.int32)
            sent = keys.view(np.uint8).reshape(-1, 8)[:, :SENT]
            share, first = np.unique(keys >> np.uint64(8 * SENT), return_index=True)
            ends = np.r_[first[1:], len(keys)]
            n = len(share)
            out.append(batch(asked, np.full(n, kind), share.astype(np.int32), np.full(n, rows["chunk"][0].as_py()), [sent[i:j].tobytes() for i, j in zip(first, ends)], [own[i:j].tobytes() for i, j in zip(first, ends)]))
        return pa.Table.from_batches(out)

    def answer(batches):
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in asked.names)))
        for (kind, share), group in groupby(rows, key=lambda row: row[:2]):
            _, _, chunk, hashes, own = zip(*group)
            size = np.array([len(h) // SENT for h in hashes])
            keys = np.zeros((size.sum(), 8), np.uint8)
            keys[:, :SENT] = np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, SENT)
            _, at = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
            count = np.bincount(at, np.frombuffer(b"".join(own), np.int32)).astype(np.int64)
            ends = np.cumsum(size)
            yield batch(given, [None], [kind], [share], [None], [int(count.sum())], [int((count > 0).sum())])
            for one, i, j in zip(chunk, ends - size, ends):
                yield batch(given, [one], [kind], [share], [count[at[i:j]].tobytes()], [None], [None])

    lists = texts.groupBy("chunk").applyInArrow(ask, "kind int, share int, chunk long, hashes binary, own binary")
    lists = lists.repartition(shares, "kind", "share").sortWithinPartitions("kind", "share")
    return stored(arrow_map(lists, answer, "chunk long, kind int, share int, counts binary, total long, types long"), "corpus-counts")


def weights(cells: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Mixture weights by bucket, from ``cells`` of (bucket, occurrences, estimate, estimate, estimate)."""
    bucket = cells[:, 0].astype(int)
    mix = np.full((65, 3), 1 / 3)
    for _ in range(rounds):
        part = mix[bucket] * cells[:, 2:]
        part *= (cells[:, 1] / part.sum(1))[:, None]
        # A tenth of an occurrence for each estimate keeps every word possible.
        total = np.stack([np.bincount(bucket, part[:, k], minlength=65) for k in range(3)], 1) + 0.1
        mix = total / total.sum(1, keepdims=True)
    # A word never seen has no occurrence to learn from; one seen once has none left when it is held out.
    mix[0] = mix[1]
    return mix


def score_texts(docs: DataFrame, learn: Column, *, key: str = "doc_id", text: str = "text", chunk_bytes: int = 1 << 24) -> DataFrame:
    """One row ``(key, n_tokens, n_known, train_tokens, base_score, score)`` for each row of ``docs``.

    Rows where ``learn`` holds train the model. Tokens are words and one end per text, so null and empty
    texts have one. ``n_known`` of them occur in training texts, which have ``train_tokens``.
    ``score`` is the model's log10 probability of the text; ``base_score`` that of an
    add-one unigram model, for comparison. Equal rows get equal results and each trains.

    No word or pair gathers in one place, however common: each chunk of about ``chunk_bytes`` names it once.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    texts, shares = chunked(rows, chunk_bytes)
    counts = corpus_counts(texts, shares)
    total, types = counts.where(f"chunk is null and kind = {WORDS}").agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    n_texts = texts.where("learn").count()
    answers = counts.where("chunk is not null").select("chunk", "kind", "share", "counts")

    def looked_up(own: pa.Table, found: pa.Table) -> tuple[Tokens, Iterator]:
        """The tokens of a chunk, and its runs of texts with their counts."""
        tokens = Tokens(encoded(own["text"]), shares)
        found = found.sort_by([("kind", "ascending"), ("share", "ascending")])
        counts = {k: np.frombuffer(b"".join(found.filter(pc.equal(found["kind"], k))["counts"].to_pylist()), np.int64) for k in (WORDS, PAIRS)}
        return tokens, tokens.runs(counts, n_texts)

    def estimates(count, context, both, less: int) -> np.ndarray:
        share = np.where(context > less, (both - less) / np.maximum(context - less, 1), 0.0)
        return np.stack([np.full(len(count), 1 / (types + 1)), (count - less) / max(total - less, 1), share], 1)

    def bucket(context: np.ndarray) -> np.ndarray:
        return np.frexp(context.astype(float))[1]

    def summed(own: pa.Table, found: pa.Table) -> pa.Table:
        tokens, runs = looked_up(own, found)
        learns, out = own["learn"].to_numpy(), []
        for texts, _, *numbers in runs:
            learn = np.repeat(learns[texts], tokens.size[texts])
            count, context, both = (n[learn] for n in numbers)
            each = estimates(count, context, both, 1)
            alike = np.where(each[:, 1:] > 0, np.round(2 * np.log2(np.maximum(each[:, 1:], 1e-300))), 1).astype(np.int64)
            cell, at = np.unique((bucket(context) * 4096 - alike[:, 0] + 1) * 4096 - alike[:, 1] + 1, return_inverse=True)
            out.append(pa.table([cell, np.bincount(at, minlength=len(cell)), *(np.bincount(at, e, len(cell)) for e in each.T)], ["cell", "n", "e0", "e1", "e2"]))
        return pa.concat_tables(out)

    def joined(work, schema: str) -> DataFrame:
        return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(work, schema)

    held = joined(summed, "cell long, n long, e0 double, e1 double, e2 double").groupBy("cell").agg(*[F.sum(c).alias(c) for c in ("n", "e0", "e1", "e2")])
    trust = weights(np.array([(r["cell"] >> 24, r["n"], *(r[e] / r["n"] for e in ("e0", "e1", "e2"))) for r in held.collect()], float).reshape(-1, 5))

    def scored(own: pa.Table, found: pa.Table) -> pa.Table:
        tokens, runs = looked_up(own, found)
        out = []
        for _, first, count, context, both in runs:
            chance = (trust[bucket(context)] * estimates(count, context, both, 0)).sum(1)
            base = np.log10((count + 1) / (total + types + 1))
            out.append([np.add.reduceat(v, first) for v in ((count > 0).astype(np.int64), base, np.log10(chance))])
        known, base, score = map(np.concatenate, zip(*out))
        return pa.table([own["key"], tokens.size, known, np.full(len(known), total), base, score], [key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return joined(scored, f"`{key}` {rows.schema['key'].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
