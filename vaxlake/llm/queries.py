"""Corpus jobs over a folder of input tables, each taking ``(spark, folder)``."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm import (
    chat_format,
    contamination,
    interpolated_lm,
    jaccard,
    license_notices,
    packing,
    phrases,
    spelling,
    substrings,
    token_counts,
    toxicity,
    url_rules,
    vectors,
)
from vaxlake.llm.chat_templates import unescape
from vaxlake.llm.frames import arrow_map, in_fold, stored
from vaxlake.llm.vocabulary import tokenizer_file
from vaxlake.sources.tables import read_input

#: Hosts and sections to take or leave, before any pattern rule.
SITE_RULES = (
    url_rules.Rule("org/", "allow", site=True),
    url_rules.Rule("example.org/es/", "block", site=True),
    url_rules.Rule("example.org/en/1", "block", site=True),
    url_rules.Rule("com/fr/", "allow", site=True),
    url_rules.Rule("com/de/", "block", site=True),
)


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked by site rules, else by rules for advertising sites and pages without prose."""
    return url_rules.judge_urls(read_input(spark, base_dir, "pages"), SITE_RULES + url_rules.HOST_RULES + url_rules.PAGE_RULES)


def document_tokens(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 512 tokens."""
    docs = read_input(spark, base_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file(tokenizers, "byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near duplicates: linked at four fifths of shared five-word shingles."""
    return jaccard.near_duplicates(read_input(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents' token ids packed into sequences of 2048, with a checksum of each piece's ids."""
    small = stored(packing.pieces(read_input(spark, base_dir, "documents"), tokenizer_file(tokenizers, "word_bpe_49k.json"), checksums=True), "pieces")
    return packing.place(small, order=("doc_id", "piece", "ids_crc32")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def toxic_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being toxic; a fifth of the labels is held out of training."""
    docs = read_input(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_input(spark, base_dir, "labels").where(~in_fold("doc_id", 0, 5)).select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.train(labels, docs))
    return scored.select("doc_id", in_fold("doc_id", 0, 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the strings of 100 bytes that occur earlier in the corpus: sizes and a digest of the rest."""
    docs = read_input(spark, base_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return substrings.without_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's links to others of its label at a cosine of 0.93 or more, and the one kept of each group."""
    return vectors.near_vectors(read_input(spark, base_dir, "embeddings"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the place and the similarity of the passage."""
    return contamination.benchmark_passages(read_input(spark, base_dir, "documents"), read_input(spark, base_dir, "benchmark"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in every document, with its place and the share of it that is there."""
    return license_notices.find_notices(read_input(spark, base_dir, "documents"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability under a bigram model; a seventh of the documents is held out of training."""
    docs = read_input(spark, base_dir, "documents").select("doc_id", "text")
    scored = interpolated_lm.score_texts(docs, ~in_fold("doc_id", 2, 7))
    return scored.select("doc_id", in_fold("doc_id", 2, 7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def word_variants(docs: DataFrame) -> DataFrame:
    """Every word of six letters or more with the common word that it is probably a misspelling of."""
    return spelling.spelling_variants(docs)


def fixed_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most firmly."""
    return phrases.collocations(read_input(spark, base_dir, "documents"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation formatted for training, then read back: digests of its turns and of what the loss covers."""
    formatted = chat_format.format_conversations(turns)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    columns = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def digested(batches):
        parts = (row for b in batches for row in b.to_pylist())
        for one, own in groupby(parts, key=lambda row: row["conv_id"]):
            turns, loss, size, loss_size, n = sha256(), sha256(), 0, 0, 0

            def texts():
                nonlocal size, loss_size
                for row in own:
                    size += len(row["text"])
                    for place in row["loss"]:
                        said = unescape(row["text"][place["start"] : place["start"] + place["length"]])
                        loss_size += len(said)
                        loss.update(said.encode())
                    yield row["text"]

            for role, text in chat_format.tagged_turns(texts()):
                n += 1
                turns.update(f"{role}\n{text}\n".encode())
            yield pa.RecordBatch.from_pylist([dict(zip(columns, (one, n, turns.hexdigest(), loss_size, loss.hexdigest(), size)))])

    return arrow_map(formatted, digested, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
