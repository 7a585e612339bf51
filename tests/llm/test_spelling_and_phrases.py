"""Spelling variants and fixed phrases against plain versions."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from vaxlake.llm import phrases, tries
from vaxlake.llm.phrases import collocations
from vaxlake.llm.spelling import spelling_variants


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# ---------------------------------------------------------------- spelling

def edits(word: str, letters: str) -> set[str]:
    gone = {word[:i] + word[i + 1 :] for i in range(len(word))}
    more = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    other = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    return (gone | more | other) - {word}


def plain_variants(texts: list[str | None]) -> set[tuple]:
    n = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t) for w in [lower(w)] if len(w) >= 6)
    n = Counter({w: c for w, c in n.items() if c >= 5})
    letters = "".join(sorted({c for w in n for c in w}))
    form, near = {}, {}
    for w in n:
        near[w] = [v for v in edits(w, letters) if v in n]
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return out


def misspellings() -> list[str | None]:
    """Made-up words in chains of misspellings, with repeated letters, ties, long words and other letters."""
    rng = random.Random(3)
    words = ["letter", "lettter", "leter", "lettér", "Letters", "ÀÉÿÿÿÿ", "Àéÿÿÿÿ", "aaaaaa", "aaaaaaa", "aaaaaaaa", "b" * 70, "b" * 71, "b" * 30000]
    for _ in range(60):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(5, 9)))
        words += [word, word[:2] + word[3:], word[:4] + "d" + word[4:]]
    counts = [rng.choice([1, 4, 5, 6, 25, 30, 130, 700]) for _ in words]
    counts[:4] = [700, 130, 25, 5]
    bag = [w for w, c in zip(words, counts) for _ in range(min(c, 6) if len(w) > 100 else c)]
    rng.shuffle(bag)
    return [None, "", " - ", *(" 7".join(bag[i : i + 50]) for i in range(0, len(bag), 50))]


@pytest.mark.parametrize("filter_bytes", [1 << 25, 256])
def test_variants_match_a_plain_version(spark, filter_bytes):
    texts = misspellings()
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word long")
    got = [tuple(r) for r in spelling_variants(docs, filter_bytes=filter_bytes).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_variants(texts)
    assert any(r[1] and r[2] != r[1] for r in got)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("one two",)], "text string")).count() == 0


# ---------------------------------------------------------------- phrases

def plain_collocations(rows: list[tuple], least: int, top: int, percent: int = 80) -> list[tuple]:
    f: dict[str, Counter] = defaultdict(Counter)
    n: Counter = Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    f[lang or "und"][tuple(words[i : i + k])] += 1
    out = []
    for lang, count in f.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q for p, b in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) for q in [p[i:j]] if 100 * b >= percent * found[q]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, _, l, r = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n[lang], -s))
    return sorted(out)


def phrase_rows() -> list[tuple]:
    """Made-up texts with fixed phrases, repeats that overlap, odd blanks and marks, and two spellings of no language."""
    rng = random.Random(5)
    fixed = ["New  York\tCity", "a a a a a", "über\u00a0all gut", "of the", "in spite of the"]
    rows = [(None, None), ("en", ""), ("en", " .,; "), ("und", "of the of the")]
    for i in range(300):
        words = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice("red Blue green é x-y 7".split()) for _ in range(rng.randint(1, 60))]
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(w + rng.choice([" ", " ", " ", "  ", ". ", ",", "\n"]) for w in words)))
    return rows + rows[-3:]


@pytest.mark.parametrize(("filter_bytes", "trie_size", "top"), [(1 << 25, 1_000_000, 2000), (64, 40, 7)])
def test_collocations_match_a_plain_version(spark, filter_bytes, trie_size, top):
    rows = phrase_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(5)
    got = sorted(map(tuple, collocations(docs, top=top, filter_bytes=filter_bytes, trie_size=trie_size).collect()))
    expected = plain_collocations(rows, 30, top)
    assert len(expected) > 15
    assert got == expected


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([(None, None), ("en", "one two")], "lang string, text string")).count() == 0


def test_phrases_take_no_more_memory_where_more_texts_come_at_once(spark, monkeypatch):
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(400)) for _ in range(4000)]
    tasks, peaks, run = [], [], phrases.arrow_map
    monkeypatch.setattr(phrases, "arrow_map", lambda df, work, schema: tasks.append(work) or run(df, work, schema))
    collocations(spark.createDataFrame([("en", t) for t in texts[:100]], "lang string, text string"), least=2)
    over_texts = [t for t in tasks if t.__name__ != "added"]
    assert len(over_texts) == 4
    for task in over_texts:
        for n in (1000, 4000):
            rows = pa.RecordBatch.from_pydict({"lang": ["en"] * n, "text": texts[:n]})
            tracemalloc.start()
            for _ in task([rows]):
                pass
            peaks.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
    assert all(more < 1.3 * few for few, more in zip(peaks[::2], peaks[1::2])), peaks


def test_tries_hold_nodes_with_many_children():
    rng = np.random.default_rng(1)
    phrases = sorted({tuple(rng.zipf(1.3, rng.integers(1, 5)) % 3000) for _ in range(20000)})
    size = np.array([len(p) for p in phrases])
    trie = tries.build(np.concatenate([np.array(p) for p in phrases]), size, ["a" if i % 3 else "b" for i in range(len(phrases))], 3000)
    words = np.concatenate([np.append(np.array(p), -1) for p in phrases])
    totals = np.zeros(len(phrases), np.int64)
    trie.count(words, "a", totals)
    every = Counter(p[i:j] for p in phrases for i in range(len(p)) for j in range(i + 1, len(p) + 1))
    assert totals.tolist() == [every[p] if i % 3 else 0 for i, p in enumerate(phrases)]
