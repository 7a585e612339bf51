"""A toxicity classifier on character n-grams, so that misspelt insults still score.

A text is the bag of the different 3- to 5-letter pieces of its words. Each piece has a small
learned vector (pieces share a hashed table); the mean of a text's vectors goes into a linear
softmax, and both are trained together. Unseen spellings share most pieces with the known ones.
Pieces weigh in the mean by how much more often toxic texts hold them than others do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.llm.frames import arrow_map, in_parts, stored
from vaxlake.llm.text import LOWER, SPACE, chunks, encoded

BUCKETS = 1 << 16
SIZES = (3, 4, 5)
#: Neutral weight added to each mean, so that a few weakly telling pieces alone decide little.
NEUTRAL = 100
#: Standard errors by which a piece's share among toxic texts must differ from that among others.
CHANCE = 4
#: Lets small vectors decide, as telling pieces are few among many.
SCALE = 100


def pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The table entries of the different pieces in each of ``texts``, and the text each comes from.

    Words are joined by one marker byte, which stands for a word's start or end within a piece.
    """
    data = LOWER[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    space = SPACE[data]
    data = np.where(space, np.uint8(32), data)
    owner = np.repeat(np.arange(len(texts) + 1), [1] + [len(t) + 1 for t in texts]) - 1
    found, owners = [], []
    for n in SIZES:
        count = max(len(data) - n + 1, 0)
        value = np.zeros(count, np.uint64)
        broken = np.zeros(count, bool)
        for k in range(n):
            value = (value << np.uint64(8)) | data[k : k + count]
            if 0 < k < n - 1:
                broken |= space[k : k + count]
        at = np.flatnonzero(~broken)
        value = (value[at] + np.uint64(n << 40)) * np.uint64(0x9E3779B97F4A7C15)
        found.append((value >> np.uint64(64 - 16)).astype(np.int64))
        owners.append(owner[at + 1])
    pair = np.unique((np.concatenate(owners) << 16) | np.concatenate(found))
    return pair & (BUCKETS - 1), pair >> 16


@dataclass
class Model:
    """What scoring needs. As the softmax is linear in the mean, each piece's vector reduces to the
    amount ``weights`` by which it moves the log-odds; ``telling`` is its share of the mean."""

    weights: np.ndarray
    telling: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        odds = np.full(len(texts), self.bias)
        moves = self.weights * self.telling
        for a, b in chunks(texts):
            entry, owner = pieces(texts[a:b])
            told = self.telling[entry] > 0
            entry, owner = entry[told], owner[told]
            odds[a:b] += np.bincount(owner, moves[entry], minlength=b - a) / (np.bincount(owner, self.telling[entry], minlength=b - a) + NEUTRAL)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def how_telling(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """A weight for each piece, from how many texts of each class hold it.

    It is the difference of the two shares in standard errors, less ``CHANCE``, which few pieces
    reach by chance. All others count nothing, so a few telling words decide in a long text too.
    """
    share = (toxic + other) / max(n_toxic + n_other, 1)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / max(n_toxic, 1) + 1 / max(n_other, 1)))
    return np.maximum(np.abs(toxic / max(n_toxic, 1) - other / max(n_other, 1)) / error - CHANCE, 0)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, odds: float, *, width: int = 8, epochs: int = 12, decay: float = 0.02, seed: int = 0) -> Model:
    """Train piece vectors and softmax together with Adam.

    ``bags`` has each text's distinct table entries and their shares of the mean. ``odds`` is
    toxic to other texts among all labelled ones. Training weighs both classes alike and has no
    bias, so a text without telling pieces is left at these odds.
    """
    if not len(bags) or toxic.all() or not toxic.any():
        return Model(np.zeros(BUCKETS), np.zeros(BUCKETS), float(np.log(max(odds, 1e-6))))
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    soft = rng.normal(0, 0.5, (width, 2)).astype(np.float32)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (table, soft)]
    balance = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    step, group = 0, min(256, max(16, len(bags) // 15))
    for epoch in range(epochs):
        rate = 0.05 * (1 - epoch / epochs) + 0.002
        order = rng.permutation(len(bags))
        for at in range(0, len(order), group):
            rows = order[at : at + group]
            step += 1
            entry = np.concatenate([bags[r][0] for r in rows])
            share = np.concatenate([bags[r][1] for r in rows])[:, None] * np.float32(SCALE)
            size = np.array([len(bags[r][0]) for r in rows])
            owner = np.repeat(np.arange(len(rows)), size)
            mean = np.zeros((len(rows), width), np.float32)
            if len(entry):
                mean[size > 0] = np.add.reduceat(share * table[entry], (np.cumsum(size) - size)[size > 0])
            logit = mean @ soft
            p = np.exp(logit - logit.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), toxic[rows].astype(int)] -= 1
            p *= balance[rows, None] / len(rows)
            back = p @ soft.T
            push = np.stack([np.bincount(entry, share[:, 0] * back[owner, d], minlength=BUCKETS) for d in range(width)], 1)
            for value, slope, (m, v) in zip((table, soft), (push + 1e-6 * table, mean.T @ p + 1e-4 * soft), state):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                value *= np.float32(1 - rate * decay)
                value -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    way = soft[:, 1] - soft[:, 0]
    return Model((SCALE * table @ way).astype(np.float64), np.ones(BUCKETS), float(np.log(odds)))


def train(labels: DataFrame, docs: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = 2000) -> Model:
    """Fit on the texts of at most ``per_class`` labelled ids of each class, chosen by a hash of the id.

    The choice needs ids and labels alone; only the chosen texts are fetched. Rows without an id or
    label, and labels without a text's row, are left out; null texts count as empty, and of several
    texts with one id the first in order counts. The driver gets two counts for each table entry
    and, for each text, the numbers of its telling pieces.
    """
    known = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"))
    ids = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), (F.col(label) != 0).alias("toxic")).distinct().join(known, "key", "left_semi")
    ids = stored(ids, "labels")
    counts = {r["toxic"]: r["count"] for r in ids.groupBy("toxic").count().collect()}
    first = [ids.where(F.col("toxic") == c).orderBy(F.xxhash64("key"), "key").limit(per_class) for c in (True, False)]
    chosen = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(first[0].union(first[1])), "key")

    def bags(batches):
        for b in batches:
            entries = [pieces([t])[0].astype(np.int32) for t in encoded(b.column("text"))]
            yield pa.RecordBatch.from_arrays([b.column("key").cast(pa.string()), b.column("toxic"), pa.array(entries, pa.list_(pa.int32()))], ["key", "toxic", "entries"])

    sample = stored(arrow_map(chosen.groupBy("key", "toxic").agg(F.min("text").alias("text")), bags, "key string, toxic boolean, entries array<int>"), "labelled-pieces")
    found = np.zeros((2, BUCKETS))
    for r in sample.select("toxic", F.explode("entries").alias("entry")).groupBy("toxic", "entry").count().collect():
        found[int(r["toxic"]), r["entry"]] = r["count"]
    taken = {c: min(counts.get(c, 0), per_class) for c in (True, False)}
    telling = how_telling(found[1], found[0], taken[True], taken[False])

    def told(batches):
        for b in batches:
            entries = [np.array([e for e in own if telling[e]], np.int32) for own in b.column("entries").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("key"), b.column("toxic"), pa.array(entries, pa.list_(pa.int32()))], ["key", "toxic", "entries"])

    rows = arrow_map(sample, told, "key string, toxic boolean, entries array<int>").collect()
    rows.sort(key=lambda r: (r["key"], r["toxic"]))
    shares = [(e := np.array(r["entries"], np.int64), (telling[e] / (telling[e].sum() + NEUTRAL)).astype(np.float32)) for r in rows]
    odds = (counts.get(True, 0) + 0.5) / (counts.get(False, 0) + 0.5)
    model = fit(shares, np.array([r["toxic"] for r in rows], bool), odds)
    return Model(model.weights, telling, model.bias)


def score(docs: DataFrame, model: Model, *, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability ``name`` that each text is toxic, from its text alone.

    A column of that name is replaced. Null and empty texts get the share of toxic texts among
    the labelled ones, as there is nothing to tell them by. The model has a fixed size.
    """
    kept = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        for b in in_parts(batches):
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(shared.value.score(encoded(b.column(text))))], [*b.schema.names, name])

    from pyspark.sql.types import DoubleType, StructType

    return arrow_map(kept, scored, StructType([*kept.schema.fields]).add(name, DoubleType()))
