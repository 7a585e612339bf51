"""Operators on document texts against brute force, on made-up rows with nulls, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from vaxlake.llm import contamination, interpolated_lm, jaccard, license_notices, packing, substrings, token_counts, toxicity
from vaxlake.llm.frames import components, in_parts
from vaxlake.workspace import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, score double, kept string, n int, key string"
ODD = [None, "", " \n", "a", "one two", "Ünï cödé £ 漢字", "x" * 300, "word " * 3000]


def texts(count: int = 60, seed: int = 1) -> list[str | None]:
    """Random words; some texts are copies of others with a word changed, some share passages."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(300)]
    out: list[str | None] = []
    for i in range(count):
        if i % 4 == 3:
            own = out[rng.randrange(len(out))].split()
            own[rng.randrange(len(own))] = "Changed"
        elif i % 4 == 2:
            own = rng.choices(words, k=30) + out[0].split()[:40] + rng.choices(words, k=20)
        else:
            own = rng.choices(words, k=rng.randint(60, 200))
        out.append(" ".join(own))
    return out + ODD + [out[0]]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", 0.5, "k", 1, "x") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(texts()))
    return rows, frame(spark, rows + [rows[5], (None, "a text without an id")])


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, n=5):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_near_duplicates_equal_brute_force(docs, empty):
    rows, df = docs
    sets = {i: shingles(t) for i, t in rows}
    group = dict(zip(sets, sets))
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in sets):
            break
    got = jaccard.near_duplicates(df).collect()
    assert len(got) == df.count()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert jaccard.near_duplicates(empty).count() == 0


def test_repeats_equal_brute_force(docs, empty, monkeypatch):
    rows, df = docs
    seen, expected = set(), {}
    for i, t in rows:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(x for x, g in zip(data, gone) if not g)
        expected[i] = (hashlib.md5(kept).hexdigest(), len(re.findall(b"\1+", gone)))
    for crowd in (10_000, 1):
        monkeypatch.setattr(substrings, "CROWD", crowd)
        got = [r for r in substrings.without_repeats(df).collect() if r["doc_id"] is not None]
        assert {(r["doc_id"], hashlib.md5(r["kept"]).hexdigest(), len(r["removed"])) for r in got} == {(i, *e) for i, e in expected.items()}
        assert len(got) == len(rows) + 1
    assert substrings.without_repeats(empty).count() == 0


def test_repeated_rows_keep_what_only_they_hold(spark):
    rng = random.Random(9)
    text = "".join(rng.choices("abcdefgh ", k=400))
    near = text[:200] + "#" + text[201:]
    rows = [(1, text), (1, text), (2, near), (2, near), (None, "n" + text[:50] + near[150:260]), (None, "n" + text[:50] + near[150:260])]
    got = {(r["doc_id"], tuple(tuple(s) for s in r["removed"])) for r in substrings.without_repeats(frame(spark, rows)).collect()}
    assert {(k, s) for k, s in got if k is None} == {(None, ())}
    assert {(k, s) for k, s in got if k == 1} == {(1, ())}
    assert {(k, s) for k, s in got if k == 2} == {(2, ((0, 400),))}


def test_strings_of_crowded_seeds_are_never_transformed(spark, monkeypatch):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh ", k=150))
    rows = [(i, "".join(rng.choices("ijklmnop ", k=120)) + passage) for i in range(60)]
    plain = substrings.arrow_map

    def watched(df, work, schema):
        def run(batches):
            real = substrings.suffix_order

            def small(text):
                assert len(text) < 10_000
                return real(text)

            substrings.suffix_order = small
            try:
                yield from work(batches)
            finally:
                substrings.suffix_order = real

        return plain(df, run, schema)

    monkeypatch.setattr(substrings, "arrow_map", watched)
    monkeypatch.setattr(substrings, "CROWD", 20)
    got = {r["doc_id"]: [tuple(s) for s in r["removed"]] for r in substrings.without_repeats(frame(spark, rows)).collect()}
    shared = {i: 120 for i, _ in rows[1:]}
    for i, t in rows[1:]:
        while any(o[shared[i] - 1 :] == t[shared[i] - 1 :] for _, o in rows[:i]):
            shared[i] -= 1
    assert got == {0: [], **{i: [(at, 270)] for i, at in shared.items()}}


def test_benchmark_passages(spark, docs, empty):
    rows, df = docs
    rng = random.Random(5)
    items = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "epsilon", "zeta", "eta"], k=n)) for n in (20, 35, 35, 3)]
    near = items[1].split()
    near[0] = "changed"
    far = items[2].split()
    far[5] = far[15] = far[25] = "changed"
    held = {200: f"before {items[0].upper()}\nafter it", 201: "x y z " + " ".join(near), 202: " ".join(far), 203: items[3], 204: "words " * 50 + items[2]}
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*items, None, ""])], "item_id long, text string, doc_id string")
    both = df.union(frame(spark, held.items()))
    got = {(r["doc_id"], r["item_id"]): (r["start"], round(r["similarity"], 3)) for r in contamination.benchmark_passages(both, benchmark).collect()}
    assert got == {(200, 0): (1, 1.0), (201, 1): (3, round(30 / 32, 3)), (204, 2): (50, 1.0)}
    assert contamination.benchmark_passages(empty, benchmark).count() == 0
    assert contamination.benchmark_passages(df, benchmark.limit(0)).count() == 0


def test_benchmark_items_in_shorter_documents(spark):
    rng = random.Random(6)
    item = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(50)]
    rows = [(1, " ".join(item[:-1])), (2, " ".join(item[4:])), (3, " ".join(item[:30]))]
    got = contamination.benchmark_passages(frame(spark, rows), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["start"], round(r["similarity"], 3)) for r in got} == {(1, 0, round(45 / 46, 3)), (2, 0, round(42 / 46, 3))}


@pytest.mark.parametrize("n", [1, 5])
def test_placed_shingles_are_those_of_the_arrays(docs, n):
    _, df = docs
    arrays = contamination.with_shingles(df, "text", n).select("doc_id", F.posexplode("shingles"))
    rows = contamination.placed_shingles(df, "text", n).select("doc_id", "at", "shingle")
    assert sorted(map(repr, map(tuple, rows.collect()))) == sorted(map(repr, map(tuple, arrays.collect()))) != []


def test_windows_crowded_with_hits(spark):
    rng = random.Random(7)
    rows = [(sorted(rng.sample(range(40), rng.randrange(20))), rng.randrange(1, 12), rng.randrange(1, 8)) for _ in range(60)]
    df = spark.createDataFrame(rows, "hits array<int>, size int, least int")
    got = df.select("*", contamination.crowded(F.col("hits"), F.col("size"), F.col("least")).alias("starts")).collect()
    for r in got:
        assert sorted(r["starts"]) == [s for s in range(-40, 40) if sum(s <= h < s + r["size"] for h in r["hits"]) >= r["least"]]


def test_benchmark_passages_just_similar_enough(spark):
    """Rows without an id are one document, as are rows that share one; a single changed word leaves 8 of 10 shingles."""
    rng = random.Random(8)
    item, other = ([("".join(rng.choices("abcdefgh", k=6))) for _ in range(13)] for _ in range(2))
    changed, worse = [*item[:-1], "x"], [*item[:-2], "x", "y"]
    rows = [(1, "a b c " + " ".join(changed)), (2, " ".join(worse)), (None, " ".join(other)), (None, "a " + " ".join(item)), (None, None), (3, "z " + " ".join(item)), (3, " ".join(item)), (4, " ".join(item[:6])), (4, " ".join(item[6:]))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other))], "item_id long, text string")
    got = contamination.benchmark_passages(frame(spark, rows), benchmark, radius=40).collect()
    assert {tuple(r) for r in got} == {(1, 7, 2, 0.8), (None, 8, 0, 1.0), (None, 7, 1, 1.0), (3, 7, 0, 1.0)} and len(got) == 4


def test_token_counts_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    _, df = docs
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    more = ["<|endoftext|> a <|endoftext|>b", "two  blanks   three\n \n b\t c", "it's  12½ x\u00a0y", "a\x00b"]
    both = df.union(frame(df.sparkSession, enumerate(more, 300)))
    for r in token_counts.count_tokens(both, path, name="n").collect():
        assert r["n"] == len(whole.encode(r["text"] or "", add_special_tokens=False)), r["text"]
    assert token_counts.count_tokens(empty, path).count() == 0


def test_packing_round_trip(docs, empty):
    import numpy as np
    from tokenizers import Tokenizer

    rows, df = docs
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, room = Tokenizer.from_file(path), 256
    pieces = packing.pack(df, path, room=room).collect()
    ids: dict = {}
    for r in sorted((r for r in pieces if r["doc_id"] not in (None, 5)), key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids.setdefault(r["doc_id"], []))
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert ids == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows if i != 5}
    sequences: dict = {}
    for r in pieces:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= room
    bins: list[int] = []  # first-fit decreasing, which packing must not do worse than
    for n in sorted((r["length"] for r in pieces), reverse=True):
        at = next((i for i, left in enumerate(bins) if left >= n), None)
        if at is None:
            bins.append(room - n)
        else:
            bins[at] -= n
    assert len(sequences) <= len(bins)
    assert packing.pack(empty, path).count() == 0


def test_best_two_fit_trades_the_smallest_piece():
    slots = packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10)
    first = sorted(s.length for s in slots if s.sequence == 0)
    assert first == [2, 2, 6]


def test_toxicity_catches_unseen_spellings(spark, empty):
    # Insults made up for the test, among neutral random words.
    rng = random.Random(3)
    words = ["".join(rng.choices("lmnoprstaeiu", k=6)) for _ in range(400)]
    rows = []
    for i in range(400):
        own = rng.choices(words, k=60)
        if i % 4 == 0:
            own[:3] = rng.choices(["zgrubby", "wikkedly", "zgrubbies"], k=3)
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows + [(900, None, 0), (901, "x", None), (None, "y", 1)], "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.drop("text"), labelled.drop("toxic"))
    rude = " ".join(rng.choices(words, k=40) + ["zgrubbyy", "zzgrubby", "wikkedlyy"])
    got = {r["doc_id"]: r["score"] for r in toxicity.score(frame(spark, [(1, rude), (2, " ".join(rng.choices(words, k=40))), (3, None), (4, "")]), model).collect()}
    assert got[1] > 0.5 > got[2] and got[3] == got[4] and 0 <= got[3] <= 1
    assert toxicity.score(empty, model).count() == 0


def test_language_model_beats_unigrams_on_held_out_texts(spark, empty):
    rng = random.Random(4)
    after = {w: rng.choices(range(50), k=3) for w in range(50)}
    rows = []
    for i in range(300):
        w, own = rng.randrange(50), []
        for _ in range(40):
            own.append(f"w{w}")
            w = rng.choice(after[w])
        rows.append((i, " ".join(own)))
    df = frame(spark, rows + [(400, None), (401, "never seen"), rows[0]])
    got = interpolated_lm.score_texts(df, F.col("doc_id") % 5 != 0).collect()
    assert len(got) == 303
    by = {r["doc_id"]: r for r in got}
    assert by[400]["n_tokens"] == 1 and by[0]["n_tokens"] == 41
    assert sum(by[i]["score"] for i in range(0, 300, 5)) > 0.8 * sum(by[i]["base_score"] for i in range(0, 300, 5))
    assert all(r["score"] <= 0 for r in got)
    assert interpolated_lm.score_texts(empty, F.lit(True)).count() == 0


def test_words_after_an_unseen_word_trust_what_those_after_a_rare_one_do():
    import numpy as np

    mix = interpolated_lm.weights(np.array([(1, 90, 0.001, 0.02, 0.0), (5, 90, 0.001, 0.02, 0.4)]))
    assert mix[0].tolist() == mix[1].tolist() and mix[0][1] > 0.9 and mix[0][2] < 0.01


def test_license_notices(spark, docs, empty):
    words = "lorem ipsum dolor " * 20
    rows = [(1, words + "Licensed under the Apache\n * License, Version 2.0. " + words), (2, "Released under the MIT License.\nReleased under the MIT License."), (3, "the licence of the house"), (4, None)]
    got = sorted((r["doc_id"], r["license"], r["coverage"]) for r in license_notices.find_notices(frame(spark, rows)).collect())
    assert got == [(1, "Apache-2.0", 1.0), (2, "MIT", 1.0), (2, "MIT", 1.0)]
    assert license_notices.align("a x b y c".split(), "a b z c".split()) == [(0, 0), (2, 1), (4, 3)]
    assert license_notices.find_notices(empty).count() == 0


def test_reworded_notices_without_their_rarest_word(spark):
    reworded = "This program is licensed under the GNU General Public License, version 3. "
    intact = reworded.replace("program", "work")
    fill = "lorem ipsum dolor " * 10
    rows = [(1, reworded + fill + reworded + fill + "work"), (2, intact + reworded), (3, reworded + intact + reworded), (4, fill + reworded)]
    rows.append((5, "This Source Code Form is subject to the terms of the Mozilla Public Terms, v. 2.0."))
    got = sorted((r["doc_id"], r["license"], r["start"], r["end"], round(12 * r["coverage"])) for r in license_notices.find_notices(frame(spark, rows)).collect())
    assert got == [(i, "GPL-3.0", at, at + 11, n) for i, at, n in [(1, 0, 11), (1, 42, 11), (2, 0, 12), (2, 12, 11), (3, 0, 11), (3, 12, 12), (3, 24, 11), (4, 30, 11)]] + [(5, "MPL-2.0", 0, 15, round(12 * 15 / 16))]


def test_toxicity_without_labels(spark, empty):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(none, empty)
    assert {r["score"] for r in toxicity.score(frame(spark, [(1, "any text"), (2, None)]), model).collect()} == {0.5}


def test_toxicity_finds_held_out_documents(spark, data_root):
    """On the given labels, a fifth of them held out: most toxic texts are found and few others."""
    from vaxlake.llm.queries import toxic_scores

    base = f"{data_root}/sf0.1"
    scored = toxic_scores(spark, base).where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("toxic is not null")
    found = {r["toxic"]: (r["found"], r["n"]) for r in scored.groupBy("toxic").agg(F.sum("predicted").alias("found"), F.count("*").alias("n")).collect()}
    assert found[1][0] >= 0.75 * found[1][1] and found[0][0] <= 0.02 * found[0][1], found


def stored_bytes(spark, pattern):
    root = Path(urlparse(checkpoint_root(spark)).path)
    return sum(f.stat().st_size for f in root.rglob(pattern) if f.is_file())


def test_packing_stores_ids_once(spark):
    rng = random.Random(7)
    df = frame(spark, [(i % 300, " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(500))) for i in range(400)])
    before = stored_bytes(spark, "*")
    pieces = packing.pack(df, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    assert stored_bytes(spark, "*") - before < sum(len(r["ids"]) for r in pieces)
    assert len({(r["sequence_id"], r["offset"]) for r in pieces}) == len(pieces) >= 400


def test_tasks_of_a_worker_share_one_dictionary_of_words(spark, monkeypatch):
    import pyarrow as pa
    from pyspark import cloudpickle

    made, tasks, make = [], [], packing.WordEncoder.__init__
    monkeypatch.setattr(packing.WordEncoder, "__init__", lambda self, tokenizer: made.append(self) or make(self, tokenizer))
    monkeypatch.setattr(packing, "arrow_map", lambda df, work, schema: tasks.append(cloudpickle.dumps(work)) or df)
    monkeypatch.setattr(packing, "_encoders", {})
    packing.pieces(spark.createDataFrame([(1, "one")], "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pa.RecordBatch.from_pydict({"key": [1], "text": ["one two"]})
    first, second = (list(cloudpickle.loads(tasks[0])([rows])) for _ in range(2))
    assert first == second and len(made) == 1


def test_long_rows_come_in_parts():
    import pyarrow as pa

    rows = pa.RecordBatch.from_pydict({"n": [*range(9)], "text": ["a" * 100] * 4 + [None, "", "b" * 1000, "c", "d" * 300]})
    parts = list(in_parts([rows, rows.slice(0, 0)], 400))
    assert pa.Table.from_batches(parts).to_pylist() == rows.to_pylist()
    assert all(p.nbytes <= 400 or p.num_rows == 1 for p in parts)


def test_packed_checksums(docs):
    import os
    import zlib

    _, df = docs
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with_ids = sorted((r["doc_id"] or -1, r["piece"], r["length"], zlib.crc32(r["ids"])) for r in packing.pieces(df, path).collect())
    assert with_ids == sorted((r["doc_id"] or -1, r["piece"], r["length"], r["ids_crc32"]) for r in packing.pieces(df, path, checksums=True).collect())


def test_language_model_takes_little_storage_and_counts_across_chunks(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(100))) for i in range(2000)]

    before = stored_bytes(spark, "*.parquet")
    got = interpolated_lm.score_texts(frame(spark, rows), F.col("doc_id") % 5 != 0, chunk_bytes=1 << 17).collect()
    assert stored_bytes(spark, "*.parquet") - before < 2 * sum(len(text) for _, text in rows)
    count = Counter(w for i, text in rows if i % 5 for w in [*text.split(), ""])
    total, texts = sum(count.values()), dict(rows)
    for r in got:
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in [*texts[r["doc_id"]].split(), ""])
        assert r["train_tokens"] == total and abs(r["base_score"] - base) < 1e-6


def test_language_model_keeps_few_numbers_for_each_token():
    rng = random.Random(6)
    chunk = [" ".join(rng.choices("abcdefgh", k=500)).encode() for _ in range(2000)]
    interpolated_lm.Tokens(chunk[:10], 16)
    tracemalloc.start()
    tokens = interpolated_lm.Tokens(chunk, 16)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * tokens.size.sum()
