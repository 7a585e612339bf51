"""Numpy kernels over batches of texts: words, word hashes and word shingles.

A word is a maximal run of bytes other than blank and ``\\t \\n \\v \\f \\r``; A-Z are
lower-cased first. Texts are handled as UTF-8 bytes, so other letters are left as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes of text worked on at once; small enough to stay in the processor's cache.
CHUNK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * CHUNK)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, _BASE)])
        _inverses = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, inverse)])
    return _powers[:n], _inverses[:n]


def encoded(column) -> list[bytes]:
    """The UTF-8 bytes of an Arrow string column; null counts as empty."""
    return [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in column.to_pylist()]


def chunks(texts: list[bytes], size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``size`` bytes, or one longer text."""
    first, total = 0, 0
    for i, t in enumerate(texts):
        if total and total + len(t) > size:
            yield first, i
            first, total = i, 0
        total += len(t) + 1
    if first < len(texts):
        yield first, len(texts)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and where each text's words begin (one more entry ends the last)."""
    data = LOWER[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    edge = np.flatnonzero(np.diff(SPACE[data].view(np.int8)))
    start, end = edge[::2] + 1, edge[1::2] + 1
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start])
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(start, begins)


def shingle_hashes(texts: list[bytes], n: int = 5) -> list[np.ndarray]:
    """For each text the hashes of its ``n``-word shingles in order, repeats included.

    A text of fewer words gives its whole word sequence as one shingle; one without words
    gives none.
    """
    out: list[np.ndarray] = []
    for a, b in chunks(texts):
        words, first = word_hashes(texts[a:b])
        size = max(len(words) - n + 1, 0)
        grams = np.full(size, np.uint64(n))
        for k in range(n):
            grams *= _BASE
            grams += words[k : k + size]
        grams = mix(grams)
        for i, j in zip(first[:-1].tolist(), first[1:].tolist()):
            if j - i >= n:
                out.append(grams[i : j - n + 1])
            elif j > i:
                whole = np.uint64(j - i) + np.zeros(1, np.uint64)
                for w in words[i:j]:
                    whole = whole * _BASE + w
                out.append(mix(whole))
            else:
                out.append(np.zeros(0, np.uint64))
    return out
