"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as stored Parquet. All but the last return the
columns of ``documents`` and ``_row``, a number that the first stage gives each row: ids may be null
or shared, so they don't tell documents apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm import contamination, jaccard, packing, substrings, toxicity
from vaxlake.llm.frames import stored
from vaxlake.llm.vocabulary import tokenizer_file
from vaxlake.sources.tables import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a classifier trained on all labels doesn't find toxic."""
    model = toxicity.train(read_input(spark, base_dir, "labels"), read_input(spark, base_dir, "documents"))
    return toxicity.score(docs, model, name="_toxic").where("_toxic < 0.5").drop("_toxic").withColumn("_row", F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, if any has one.

    Repeated rows count as copies; without words, only if they have an id.
    """
    ids = docs.select("_row", "doc_id", F.xxhash64("text").alias("same"))
    wordless = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "same", F.when(F.col("doc_id").isNull(), F.col("_row")).alias("own")))
    group = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("best")
    first = jaccard.near_duplicates(docs, key="_row").join(ids, "_row").groupBy(group.alias("group"), wordless.alias("wordless")).agg(best)
    return docs.join(first.select("best._row"), "_row", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts without the passages of 100 bytes or more that occur earlier in the corpus.

    A letter cut in half goes with the passage. Documents of which nothing is left are dropped.
    """
    cut = substrings.without_repeats(docs)
    text = F.when(F.size("removed") > 0, F.replace(F.call_function("make_valid_utf8", F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))).otherwise(F.col("text"))
    kept = cut.where((F.size("removed") == 0) | (F.octet_length("kept") > 0)).withColumn("text", text)
    return kept.withColumn("n_chars", F.when(F.size("removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = contamination.benchmark_passages(docs, read_input(spark, base_dir, "benchmark"), key="_row").select("_row").distinct()
    return docs.join(found, "_row", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids packed into sequences of 2048: one row per piece, with its sequence and offset."""
    return packing.pack(docs, tokenizer_file(None, "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_input(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
