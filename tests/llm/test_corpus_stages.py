"""The stages from raw documents to clean ones, on made-up rows whose ids are null or shared."""

from __future__ import annotations

import random

import corpus_pipeline
from vaxlake.llm.frames import stored


def test_documents_without_an_id_of_their_own_are_judged_by_themselves(spark, scratch):
    rng = random.Random(7)

    def prose(name, n=60):
        return " ".join([name, *("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))])

    items = [prose("item", 30), prose("item", 30)]
    first = prose("first")
    rows = [(None, first), (None, first + " changed"), (None, prose("second")), (None, "leak " + items[0]), (7, prose("third")), (7, "leak " + items[1]), (8, prose("fourth")), (9, ""), (9, "")]
    spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(8, 0), (9, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, scratch), "stage")
    assert sorted(r["text"].split(" ")[0] for r in docs.collect()) == ["", "first", "fourth", "second", "third"]
