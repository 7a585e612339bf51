"""Blocked Bloom filters over 64-bit keys, cut into shards and bounded in size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Where each of a key's four bits within its block is read from.
SHIFTS = (40, 46, 52, 58)
#: Keys for each block of 64 bits.
SHARE = 4


@dataclass
class Bloom:
    """One row of 64-bit blocks; shard ``s`` has ``size[s]`` of them, from ``first[s]`` on."""

    blocks: np.ndarray
    first: dict[int, int]
    size: dict[int, int]

    def holds(self, shard: int, keys: np.ndarray) -> np.ndarray:
        """Which ``keys`` (unsigned) the shard may hold. It never misses one that it does hold."""
        if shard not in self.first:
            return np.zeros(keys.shape, bool)
        block = self.blocks[(keys & np.uint64(self.size[shard] - 1)).astype(np.int64) + self.first[shard]]
        mask = np.zeros(keys.shape, np.uint64)
        for s in SHIFTS:
            mask |= np.uint64(1) << ((keys >> np.uint64(s)) & np.uint64(63))
        return block & mask == mask


def bloom_filter(keys: DataFrame, most_bytes: int = 1 << 25) -> Bloom:
    """A filter of the rows ``(shard int, key long)``, of at most ``most_bytes``.

    Beyond that size it lets more other keys pass, but still never misses one. Blocks are built
    by an aggregation; the driver gets one number for each. There should be few shards.
    """
    counts = {r["shard"]: r["count"] for r in keys.groupBy("shard").count().collect()}
    share = SHARE
    while True:
        size = {s: 1 << max(0, (n // share)).bit_length() for s, n in counts.items()}
        if 8 * sum(size.values()) <= most_bytes or max(size.values()) == 1:
            break
        share *= 2
    first = dict(zip(size, np.cumsum([0, *size.values()]).tolist()))
    blocks = np.zeros(sum(size.values()), np.uint64)
    if counts:
        def entry(table: dict[int, int]) -> Column:
            return F.create_map(*[F.lit(x) for s, v in table.items() for x in (s, v)])[F.col("shard")]

        mask = F.lit(0).cast("long")
        for s in SHIFTS:
            mask = mask.bitwiseOR(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {s}) & 63 as int))"))
        place = entry(first).cast("long") + F.col("key").bitwiseAND(entry(size).cast("long") - 1)
        got = keys.select(place.alias("place"), mask.alias("mask")).groupBy("place").agg(F.bit_or("mask").alias("mask")).toArrow()
        blocks[got["place"].to_numpy()] = got["mask"].to_numpy().view(np.uint64)
    return Bloom(blocks, first, size)
