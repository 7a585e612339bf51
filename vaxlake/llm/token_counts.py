"""Token counts of texts without producing their ids."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from vaxlake.llm.frames import arrow_map
from vaxlake.llm.vocabulary import BYTE_LEVEL, Lookup, load, merged, sections

_counters: dict[str, TokenCounter] = {}
#: Marks a word that can't be counted by itself; more than any text has tokens.
_JOINED = -(1 << 50)


class TokenCounter:
    """Counts tokens from how often each distinct pre-token occurs and how many pieces it has."""

    def __init__(self, tokenizer):
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        tokens = merged(tokenizer)
        self.pieces = Lookup(lambda keys: [len(tokens(k)) for k in keys])
        self.words = Lookup(self._words)

    def _words(self, words: list[str]) -> list[int]:
        """Tokens of each word after one blank. A blank that other white space follows belongs
        to one pre-token with it, so such a word is marked."""
        found = [BYTE_LEVEL.findall(" " + w) if w and not w[0].isspace() else [] for w in words]
        pieces = self.pieces({p for f in found for p in f})
        return [sum(map(pieces.__getitem__, f)) if f else _JOINED for f in found]

    def plain(self, text: str) -> int:
        first, *rest = text.split(" ")
        frequency = Counter(rest)
        words = self.words(frequency)
        total = sum(n * words[w] for w, n in frequency.items())
        frequency = Counter(BYTE_LEVEL.findall(first if total >= 0 else text))
        pieces = self.pieces(frequency)
        return max(total, 0) + sum(n * pieces[p] for p, n in frequency.items())

    def count(self, text: str) -> int:
        total = 0
        for part in sections(text):
            plain = self.special.split(part)
            total += len(plain) - 1 + sum(map(self.plain, plain))
        return total


def count_tokens(docs: DataFrame, tokenizer: str, *, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in ``name`` (a column of that name is replaced).

    ``tokenizer`` is the file of a byte-level BPE tokenizer, readable on every executor. The
    number is what encoding the text gives without added begin or end tokens; a special token's
    string within a text counts as that one token. Null and empty texts have none.

    The pieces of each distinct pre-token are counted once per worker and joined there to the
    texts' pre-token frequencies, which are many times larger than the counts and need not move.
    """
    kept = docs.drop(name)

    def counted(batches):
        if tokenizer not in _counters:
            _counters[tokenizer] = TokenCounter(load(tokenizer))
        for b in batches:
            counts = [_counters[tokenizer].count(t or "") for t in b.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(counts, pa.int64())], [*b.schema.names, name])

    return arrow_map(kept, counted, StructType([*kept.schema.fields]).add(name, LongType()))
