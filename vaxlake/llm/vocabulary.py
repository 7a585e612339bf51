"""Tokenizers on executors: what each distinct piece of text encodes to, looked up once.

Encoding a corpus text by text repeats the same words endlessly. BPE never merges across
pre-tokens, so each distinct pre-token is encoded once and the outcome is kept while the
Python worker lives.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import regex

#: How byte-level BPE cuts text before merging: English contractions, then letters, digits or
#: other signs with the blank before them, then the blanks that are left.
BYTE_LEVEL = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for BPE over words whose blanks are dropped; digits stand alone.
WORD_LEVEL = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Between two words with one blank between them any such pattern cuts before the blank.
_SEAM = regex.compile(r"[a-z](?= [a-z])")
_tokenizers: dict = {}


def tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load(path: str):
    """The tokenizer in ``path``, once per Python worker."""
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _tokenizers[path] = Tokenizer.from_file(path)
    return _tokenizers[path]


class Lookup:
    """What ``learn`` says of each key, asked once; emptied before it holds over ``limit`` keys."""

    def __init__(self, learn: Callable[[list[str]], Iterable], limit: int = 800_000):
        self.learn, self.limit, self.known = learn, limit, {}

    def __call__(self, keys: Iterable[str]) -> dict:
        """A dictionary that holds all of ``keys`` (a set or dictionary), valid until the next call."""
        new = list(set(keys).difference(self.known))
        if new:
            if len(self.known) + len(new) > self.limit:
                self.known = {}
                new = list(set(keys))
            self.known.update(zip(new, self.learn(new)))
        return self.known


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes each byte as one visible letter: printable Latin-1 bytes as
    themselves, the others in order as the letters from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_LETTERS = _byte_letters()


def merged(tokenizer) -> Callable[[str], list]:
    """A function from one pre-token to its tokens by the tokenizer's own merges."""
    tokenize = tokenizer.model.tokenize
    return lambda key: tokenize(key.encode("utf-8", "replace").decode("latin-1").translate(_LETTERS))


def sections(text: str, size: int = 1 << 20) -> Iterable[str]:
    """``text`` in parts of about ``size`` letters, cut only between words."""
    start = 0
    while len(text) - start > size and (seam := _SEAM.search(text, start + size)):
        yield text[start : seam.end()]
        start = seam.end()
    yield text[start:] if start else text
