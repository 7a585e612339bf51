"""Series documents written as JSON files."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from vaxlake.sources.files import read_json_documents, write_json_documents


def test_written_documents_are_compressed_and_read_back(spark, tmp_path):
    reading = F.struct(F.col("id").alias("total_vaccinations"), F.lit("2021-01-01").alias("date"))
    docs = spark.range(40).select(F.concat(F.lit("C"), "id").alias("country"), F.array_repeat(reading, 200).alias("data"))
    folder = write_json_documents(docs, f"{tmp_path}/series", files=4)
    plain = docs.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0]
    assert sum(f.stat().st_size for f in Path(folder).glob("part-*")) < plain / 4
    back = read_json_documents(spark, folder).select("country", F.size("data").alias("n"), F.col("data")[0]["total_vaccinations"].alias("total"))
    assert sorted(map(tuple, back.collect())) == sorted((f"C{i}", 200, i) for i in range(40))
