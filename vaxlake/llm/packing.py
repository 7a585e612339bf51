"""Packing tokenized documents into fixed-length training sequences."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from struct import pack as pack_ids
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from vaxlake.llm.frames import arrow_map, stored_in_buckets
from vaxlake.llm.vocabulary import WORD_LEVEL, Lookup, load, merged, sections
from vaxlake.operators.ranking import number_within_large_groups

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Ids of texts, as little-endian 32-bit bytes, from the ids of their distinct words.

    For tokenizers that lower-case text and drop white space, which therefore never joins words.
    """

    def __init__(self, tokenizer):
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        tokens, plain, normal = merged(tokenizer), tokenizer.model.tokenize, tokenizer.normalizer.normalize_str

        def ids(word: str) -> list[int]:
            if any([s in word for s in special]):
                return tokenizer.encode(word, add_special_tokens=False).ids
            if word.isascii() and word.isprintable():  # only lower-cased, and each byte is written as itself
                return [t.id for part in WORD_LEVEL.findall(word.lower()) for t in plain(part)]
            return [t.id for part in WORD_LEVEL.findall(normal(word)) for t in tokens(part)]

        def words(keys: list[bytes]) -> Iterator[bytes]:
            for key in keys:
                own = ids(key.decode())
                yield pack_ids(f"<{len(own)}I", *own)

        # Most words of a large corpus are rare, so a larger dictionary mostly holds what never comes again.
        self.words = Lookup(words, limit=300_000)

    def encode(self, text: str) -> bytes:
        out = []
        for part in sections(text):
            found = part.encode("utf-8", "replace").split()
            out += map(self.words(found).__getitem__, found)
        return b"".join(out)


def encoder(tokenizer: str) -> WordEncoder:
    """The encoder of the tokenizer in this file, once per Python worker.

    Tasks must ask for it here: each task gets its own copy of a dictionary that its function names.
    """
    if tokenizer not in _encoders:
        _encoders[tokenizer] = WordEncoder(load(tokenizer))
    return _encoders[tokenizer]


def pieces(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text", room: int = 2048, end_id: int = 0, checksums: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``room`` ids only if there are more.

    One row ``(key, piece, start, length, ids)`` for each piece; ``ids`` are little-endian 32-bit
    bytes. With ``checksums``, ``ids_crc32`` takes their place, and the ids never leave the worker.
    A null or empty text is ``end_id`` alone. Repeated rows give repeated pieces.
    """
    end, column = np.array([end_id], "<u4").tobytes(), "ids_crc32" if checksums else "ids"
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def cut(batches):
        encode = encoder(tokenizer).encode
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                part = b.slice(at, 1000)
                owner, number, size, ids = [], [], [], []
                for i, t in enumerate(part.column("text").to_pylist()):
                    whole = encode(t or "") + end
                    for n, start in enumerate(range(0, len(whole), 4 * room)):
                        owner.append(i)
                        number.append(n)
                        part_ids = whole[start : start + 4 * room]
                        size.append(len(part_ids) // 4)
                        ids.append(crc32(part_ids) if checksums else part_ids)
                number = np.array(number, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(owner)), pa.array(number), pa.array(number.astype(np.int64) * room), pa.array(size, pa.int64()), pa.array(ids, pa.int64() if checksums else pa.binary())],
                    ["key", "piece", "start", "length", column],
                )

    kind = rows.schema["key"].dataType.simpleString()
    return arrow_map(rows, cut, f"key {kind}, piece int, start long, length long, {column} {'long' if checksums else 'binary'}").withColumnRenamed("key", key)


@dataclass
class Slot:
    """Pieces number ``first`` to ``first + count - 1`` of one length go to as many sequences from ``sequence`` on, all at ``offset``."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def best_two_fit(counts: dict[int, int], room: int) -> list[Slot]:
    """Where pieces go, given how many there are of each length up to ``room``.

    A bin is filled greedily with the largest pieces that still fit. Then its smallest piece
    gives way to two unpacked ones if these fit its place and the gap more tightly. Pieces of
    one length are alike, so each filling is repeated while there are pieces for it: the work
    depends on the number of lengths, not of pieces.
    """
    left = {n: c for n, c in counts.items() if c}
    sizes = sorted(left)
    used = dict.fromkeys(left, 0)
    slots, sequence = [], 0

    def take(held: list[int], gap: int) -> int | None:
        """The largest length up to ``gap`` of which ``held`` leaves a piece."""
        for at in range(bisect_right(sizes, gap) - 1, -1, -1):
            if left[sizes[at]] > held.count(sizes[at]):
                return sizes[at]
        return None

    while sizes:
        held: list[int] = []
        gap = room
        while (n := take(held, gap)) is not None:
            held.append(n)
            gap -= n
        if gap and len(held) > 1:
            smallest = held[-1]
            place, best = smallest + gap, (smallest, None, None)
            rest = held[:-1]
            for a in sizes[: bisect_right(sizes, place)]:
                if 2 * a > place and best[1]:
                    break
                if left[a] > rest.count(a) and (b := take([*rest, a], place - a)) and a + b > best[0]:
                    best = (a + b, a, b)
                    if a + b == place:
                        break
            if best[1]:
                held = [*rest, best[1], best[2]]
        times = min(left[n] // held.count(n) for n in held)
        offset = 0
        for n in held:
            slots.append(Slot(n, used[n], times, sequence, offset))
            used[n] += times
            left[n] -= times
            offset += n
        sequence += times
        sizes = [n for n in sizes if left[n]]
    return slots


def place(pieces: DataFrame, *, length: str = "length", order: tuple[str, ...] = ("doc_id", "piece"), room: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is packed.

    Sequences hold at most ``room`` ids and have no gaps between pieces. The plan is made from
    one number per length (at most ``room`` numbers, whatever the corpus size), and pieces of
    one length are numbered across tasks, so that no length is gathered in one.
    """
    numbered = number_within_large_groups(pieces, [length], [F.col(c).asc_nulls_first() for c in order], "_number")
    counts = {r[length]: r["count"] for r in pieces.groupBy(length).count().collect()}
    slots = sorted(best_two_fit(counts, room), key=lambda s: (s.length, s.first))
    table = np.array([(s.length, s.first, s.sequence - s.first, s.offset) for s in slots], np.int64).reshape(-1, 4)
    plan = pieces.sparkSession.sparkContext.broadcast(table)

    def placed(batches):
        lengths, firsts, shift, offsets = plan.value.T
        for b in batches:
            n, number = b.column(length).to_numpy(), b.column("_number").to_numpy().astype(np.int64) - 1
            at = np.zeros(len(n), np.int64)
            for size in np.unique(n):
                own = n == size
                low, high = np.searchsorted(lengths, [size, size + 1])
                at[own] = low + np.searchsorted(firsts[low:high], number[own], "right") - 1
            keep = [i for i, name in enumerate(b.schema.names) if name != "_number"]
            yield pa.RecordBatch.from_arrays([*(b.column(i) for i in keep), pa.array(number + shift[at]), pa.array(offsets[at])], [*(b.schema.names[i] for i in keep), "sequence_id", "offset"])

    schema = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())
    return arrow_map(numbered, placed, schema)


def pack(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text", room: int = 2048) -> DataFrame:
    """All documents packed into sequences: one row ``(key, piece, start, length, ids, sequence_id, offset)`` for each piece.

    Ids are stored once and stay there: only what decides a piece's place moves between tasks, and the place comes back.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    rows = pieces(docs, tokenizer, key=key, text=text, room=room).withColumn("_row", F.monotonically_increasing_id()).withColumn("_run", F.shiftright("_row", 10))
    whole = stored_in_buckets(rows, "_run", int(min(max(total >> 23, 16), 1 << 15)), "pieces")
    # Pieces that share a document's id and a number go by their first ids, then by a hash of all.
    small = whole.select("_run", "_row", F.col(key).alias("_key"), "piece", "length", F.substring("ids", 1, 32).alias("_first"), F.xxhash64("ids").alias("_hash"))
    places = place(small, order=("_key", "piece", "_first", "_hash"), room=room).select("_run", "_row", "sequence_id", "offset")
    schema = StructType([f for f in whole.schema if f.name not in ("_row", "_run")]).add("sequence_id", LongType()).add("offset", LongType())

    def joined(own: pa.Table, found: pa.Table) -> pa.Table:
        own, found = own.sort_by("_row"), found.sort_by("_row")
        return own.drop_columns(["_row", "_run"]).append_column("sequence_id", found["sequence_id"]).append_column("offset", found["offset"])

    return whole.groupBy("_run").cogroup(places.groupBy("_run")).applyInArrow(joined, schema)
