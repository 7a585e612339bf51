"""Publishing tables: replacement of rows and schema, surviving failed writes, databases."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from vaxlake.sources.catalog import create_database, database_locations, publish_table
from vaxlake.sources.files import read_delimited, read_json_documents


def test_overwrite_replaces_rows_and_survives_failure(spark, scratch):
    create_database(spark, "cat_a", f"{scratch}/a")
    first = spark.range(10).withColumn("s", F.col("id").cast("string"))
    publish_table(first, "cat_a.t", f"{scratch}/a/t")
    publish_table(first.where("id < 3"), "cat_a.t", f"{scratch}/a/t")
    assert sorted(r.id for r in spark.table("cat_a.t").collect()) == [0, 1, 2]
    failing = first.withColumn("x", F.when(F.col("id") == 7, F.raise_error(F.lit("failure made up for the test"))))
    with pytest.raises(Exception):
        publish_table(failing, "cat_a.t", f"{scratch}/a/t")
    assert sorted(r.id for r in spark.table("cat_a.t").collect()) == [0, 1, 2]
    assert spark.table("cat_a.t").columns == ["id", "s"]


def test_overwrite_replaces_schema(spark, scratch):
    create_database(spark, "cat_b", f"{scratch}/b")
    publish_table(spark.range(3).withColumn("s", F.lit("x")), "cat_b.t", f"{scratch}/b/t")
    publish_table(spark.range(2).select(F.col("id").cast("int").alias("n")), "cat_b.t", f"{scratch}/b/t")
    t = spark.table("cat_b.t")
    assert t.dtypes == [("n", "int")]
    assert t.count() == 2


def test_repeat_create_keeps_first_location(spark, scratch):
    create_database(spark, "cat_c", f"{scratch}/first")
    create_database(spark, "cat_c", f"{scratch}/second")
    loc = database_locations(spark, ["cat_c"]).first()["location"]
    assert loc.endswith("/first")


def test_csv_reads_doubled_quotes_and_blanks(spark, scratch):
    path = f"{scratch}/q.csv"
    with open(path, "w") as f:
        f.write('a,b\n"He said ""hi"", then left", x \n,\n"1,2",\n')
    rows = [tuple(r) for r in read_delimited(spark, path).collect()]
    assert rows == [('He said "hi", then left', " x "), (None, None), ("1,2", None)]


def test_truncated_json_fails_instead_of_null_rows(spark, scratch):
    path = f"{scratch}/bad.json"
    with open(path, "w") as f:
        f.write(json.dumps([{"country": "A", "iso_code": "AAA", "data": []}])[:-5])
    with pytest.raises(Exception):
        read_json_documents(spark, path).collect()
    with pytest.raises(Exception):
        read_json_documents(spark, path, schema="country string, iso_code string").collect()


def test_json_bare_object_is_one_document(spark, scratch):
    path = f"{scratch}/one.json"
    with open(path, "w") as f:
        json.dump({"country": "A", "iso_code": "AAA", "data": [{"date": "2021-01-01", "total_vaccinations": 1}]}, f, indent=2)
    assert read_json_documents(spark, path).count() == 1


def test_json_lines_and_multi_line_arrays_read_the_same_documents(spark, scratch):
    docs = [
        {"country": "A", "iso_code": "AAA", "data": [{"date": "2021-01-01", "total_vaccinations": 1}, None]},
        {"country": "B", "iso_code": None, "data": []},
    ]
    with open(f"{scratch}/array.json", "w") as f:
        json.dump(docs, f, indent=2)
    with open(f"{scratch}/lines.jsonl", "w") as f:
        f.write("\n".join(json.dumps(d) for d in docs) + "\n")
    a = read_json_documents(spark, f"{scratch}/array.json")
    b = read_json_documents(spark, f"{scratch}/lines.jsonl", multi_line=False)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_csv_with_another_delimiter(spark, scratch):
    path = f"{scratch}/pipe.csv"
    with open(path, "w") as f:
        f.write("a|b\nx, y|\"p|q\"\n")
    assert [tuple(r) for r in read_delimited(spark, path, sep="|").collect()] == [("x, y", "p|q")]


def test_a_failed_registration_leaves_the_old_table(spark, scratch, monkeypatch):
    from vaxlake.sources import catalog

    catalog.create_database(spark, "swaps", f"{scratch}/swaps")
    catalog.publish_table(spark.range(3), "swaps.t", f"{scratch}/t")
    run = type(spark).sql

    def failing(self, text, *args, **kwargs):
        if "_new_" in text and "RENAME" in text:
            raise RuntimeError("the catalog is away")
        return run(self, text, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(type(spark), "sql", failing)
        with pytest.raises(RuntimeError):
            catalog.publish_table(spark.range(5), "swaps.t", f"{scratch}/t")
    assert spark.table("swaps.t").count() == 3


def test_layer_databases_need_their_inputs(spark, scratch):
    from vaxlake.plans.jobs import create_layer_databases_job

    with pytest.raises(Exception):
        create_layer_databases_job(spark, f"{scratch}/nothing")
