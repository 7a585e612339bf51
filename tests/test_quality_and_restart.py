"""Schema checks that stop the silver job, reading quarantine, and restarting a refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from tests.fixtures import DOCUMENTS, write_raw
from vaxlake.config import Layout, RunContext
from vaxlake.operators.quality import SchemaProblems, series_schema_problems
from vaxlake.plans import layers
from vaxlake.sources.files import read_json_documents


def reading(*fields):
    return StructField("data", ArrayType(StructType(list(fields))))


GOOD = StructType([
    StructField("country", StringType()),
    StructField("iso_code", StringType()),
    reading(StructField("date", StringType()), StructField("total_vaccinations", LongType())),
])


def test_conforming_schema_has_no_problems():
    assert series_schema_problems(GOOD) == []


def test_schema_problems_are_named_by_path():
    bad = StructType([
        StructField("country", LongType()),
        reading(
            StructField("date", StringType()),
            StructField("total_vaccinations", DoubleType()),
            StructField("Country", StringType()),
        ),
    ])
    assert sorted(series_schema_problems(bad)) == sorted([
        ("country", "wrong_type"),
        ("iso_code", "missing"),
        ("data.total_vaccinations", "wrong_type"),
        ("data.Country", "name_clash"),
    ])
    flat = StructType([StructField("country", StringType()), StructField("iso_code", StringType()),
                       StructField("data", StringType())])
    assert series_schema_problems(flat) == [("data", "wrong_type")]


def test_silver_series_stops_on_a_bad_schema(spark, tmp_path):
    ctx = RunContext(layout=Layout.unique(str(tmp_path / "lake")))
    docs = spark.createDataFrame([("A", 1, [("2021-01-01", 1.5)])],
                                 "country string, iso_code long, data array<struct<date:string,total_vaccinations:double>>")
    with pytest.raises(SchemaProblems):
        layers.silver_series(spark, ctx, docs)
    assert not spark.catalog.tableExists(ctx.layout.table_name("silver", layers.S_VACCINATIONS))


def test_reading_quarantine_accounts_for_every_element(spark, tmp_path):
    _, json_path = write_raw(str(tmp_path / "raw"))
    ctx = RunContext(layout=Layout.unique(str(tmp_path / "lake")))
    docs = read_json_documents(spark, json_path)
    good, bad = layers.quarantine_series(spark, docs, ctx)
    elements = sum(len(d.get("data") or []) for d in DOCUMENTS)
    assert good.rows + bad.rows == elements
    reasons = sorted((r["country"], r["reason"]) for r in bad.table(spark).collect())
    assert reasons == [("Nowhere", "missing_code")]


def test_restart_after_a_stop_gives_the_same_tables(spark, tmp_path):
    csv_path, json_path = write_raw(str(tmp_path / "raw"))
    layout = Layout.unique(str(tmp_path / "lake"))
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    ctx = RunContext(layout=layout, run_ts=ts)
    layers.bronze_dimension_from_csv(spark, csv_path, ctx)  # the run stops here
    layers.bronze_series_from_json(spark, json_path, ctx)
    first = layers.full_refresh(spark, csv_path, json_path, ctx)
    snapshot = {
        t: sorted(map(str, spark.table(layout.table_name(layer, t)).collect()))
        for layer, t in (("bronze", "b_location"), ("bronze", "b_vaccinations"), ("silver", "s_location"),
                         ("silver", "s_vaccinations"), ("gold", "g_vaccinations"))
    }
    again = layers.full_refresh(spark, csv_path, json_path, RunContext(layout=layout, run_ts=ts))
    for (layer, t), rows in zip((("bronze", "b_location"), ("bronze", "b_vaccinations"), ("silver", "s_location"),
                                 ("silver", "s_vaccinations"), ("gold", "g_vaccinations")), snapshot.values()):
        assert sorted(map(str, spark.table(layout.table_name(layer, t)).collect())) == rows
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
