"""The whole pipeline on the hand-made fixture, checked against answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import write_raw
from vaxlake.config import Layout, RunContext
from vaxlake.plans import layers
from vaxlake.plans import leaderboards as lb

RUN_TS = dt.datetime(2024, 5, 6, 7, 8, 9, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    csv_path, json_path = write_raw(str(root / "raw"))
    ctx = RunContext(layout=Layout.unique(str(root / "lake")), run_ts=RUN_TS)
    bronze_loc = layers.bronze_dimension_from_csv(spark, csv_path, ctx)
    bronze_vac = layers.bronze_series_from_json(spark, json_path, ctx)
    layers.silver_dimension(spark, ctx)
    layers.silver_series(spark, ctx)
    gold = layers.gold_published(spark, ctx)
    return ctx, bronze_loc, bronze_vac, gold


def _table(spark, ctx, layer, name):
    return spark.table(ctx.layout.table_name(layer, name))


def test_bronze_keeps_raw_strings_and_counts(spark, refreshed):
    ctx, bronze_loc, bronze_vac, _ = refreshed
    b = _table(spark, ctx, "bronze", layers.B_LOCATION)
    assert bronze_loc.rows == 5 and b.count() == 5
    assert all(t == "string" for c, t in b.dtypes if c != "ingest_dt")
    assert b.where("location = 'Dune'").first()["vaccines"] is None
    assert b.where("location = 'Alpha'").first()["vaccines"] == "V1, V2, V3"
    assert bronze_vac.rows == 9
    assert {r["ingest_dt"] for r in b.collect()} == {RUN_TS.replace(tzinfo=None)}


def test_silver_dimension_keeps_items_as_written(spark, refreshed):
    ctx = refreshed[0]
    s = {r["location"]: r for r in _table(spark, ctx, "silver", layers.S_LOCATION).collect()}
    assert s["Alpha"]["vaccines"] == ["V1", " V2", " V3"]
    assert s["Charlie"]["vaccines"] == ["V1", "V1", ""]
    assert s["Charlie"]["last_observation_date"] is None
    assert s["Charlie"]["qty_vaccines"] == 3
    assert s["Dune"]["vaccines"] is None and s["Dune"]["qty_vaccines"] is None
    assert s["Alpha"]["note"] == "spaces after commas"
    assert "ingest_dt" not in _table(spark, ctx, "silver", layers.S_LOCATION).columns


def test_silver_series_flattens_and_keeps_extra_fields(spark, refreshed):
    ctx = refreshed[0]
    s = _table(spark, ctx, "silver", layers.S_VACCINATIONS)
    assert s.count() == 12
    assert set(r["country"] for r in s.collect()) == {"Alpha", "Bravo", "Charlie", "Dune", "Echo", "Everywhere", "Nowhere"}
    assert s.columns[:3] == ["country", "iso_code", "date"]
    assert "rate" in s.columns
    assert dict(s.dtypes)["date"] == "date"


def test_variety_reports(spark, refreshed):
    ctx = refreshed[0]
    s_loc = _table(spark, ctx, "silver", layers.S_LOCATION)
    top = [(r["location"], r["qty_vaccines"]) for r in lb.top_by_variety(s_loc).collect()]
    assert top == [("Alpha", 3), ("Charlie", 3), ("Foxtrot", 2), ("Bravo", 1), ("Dune", None)]
    ties = sorted(r["location"] for r in lb.variety_leaders_with_ties(s_loc).collect())
    assert ties == ["Alpha", "Charlie"]


def test_monthly_leaderboard(spark, refreshed):
    ctx = refreshed[0]
    s_vac = _table(spark, ctx, "silver", layers.S_VACCINATIONS)
    rows = [tuple(r) for r in lb.monthly_leaderboard(s_vac).collect()]
    assert rows == [
        (2021, 1, "Echo", 300, 1),
        (2021, 1, "Alpha", 100, 2),
        (2021, 1, "Bravo", 100, 3),
        (2021, 1, "Dune", 50, 4),
        (2021, 2, "Bravo", 500, 1),
        (2021, 2, "Charlie", 500, 2),
        (2021, 2, "Alpha", 300, 3),
        (2022, 1, "Alpha", 3000000000, 1),
    ]


def test_monthly_leaderboard_cut(spark, refreshed):
    ctx = refreshed[0]
    s_vac = _table(spark, ctx, "silver", layers.S_VACCINATIONS)
    rows = [(r["year"], r["month"], r["country"]) for r in lb.monthly_leaderboard(s_vac, n=2).collect()]
    assert rows == [(2021, 1, "Echo"), (2021, 1, "Alpha"), (2021, 2, "Bravo"), (2021, 2, "Charlie"), (2022, 1, "Alpha")]


def test_gold_yearly_leaderboard(spark, refreshed):
    gold = refreshed[3]
    rows = sorted((r["year"], r["rank_top"], r["country"], r["total_vaccinations"]) for r in gold.collect())
    assert rows == [
        (2021, 1, "Charlie", 500),
        (2021, 2, "Bravo", 500),
        (2021, 3, "Alpha", 300),
        (2021, 4, "Echo", 300),
        (2021, 5, "Dune", 50),
        (2022, 1, "Alpha", 3000000000),
    ]
    echo = gold.where("country = 'Echo'").first()
    assert echo["vaccines"] is None
    assert {r["updated_at"] for r in gold.collect()} == {RUN_TS.replace(tzinfo=None)}
    assert gold.columns == ["rank_top", "year", "country", "total_vaccinations", "vaccines", "updated_at"]


def test_increase_and_variety_first(spark, refreshed):
    ctx = refreshed[0]
    s_vac = _table(spark, ctx, "silver", layers.S_VACCINATIONS)
    s_loc = _table(spark, ctx, "silver", layers.S_LOCATION)
    feb = [
        (r["country"], r["vaccinations_added"])
        for r in lb.monthly_increase_leaderboard(s_vac).where("year = 2021 AND month = 2").collect()
    ]
    assert feb == [("Charlie", 500), ("Bravo", 400), ("Alpha", 200)]
    v3 = lb.yearly_leaderboard_variety_first(s_vac, s_loc).where("year = 2021").orderBy("rank_top")
    assert [r["country"] for r in v3.collect()] == ["Charlie", "Alpha", "Bravo", "Echo", "Dune"]


def test_rerun_changes_only_stamps(spark, refreshed, tmp_path):
    ctx, _, _, gold = refreshed
    csv_path, json_path = write_raw(str(tmp_path / "raw"))
    again = layers.full_refresh(spark, csv_path, json_path, RunContext(layout=ctx.layout))
    def strip(df):
        return sorted(tuple(r) for r in df.drop("updated_at").collect())

    assert strip(again) == strip(gold)


def test_bronze_series_flat_listing(spark, refreshed):
    ctx = refreshed[0]
    flat = layers.documents_flat(_table(spark, ctx, "bronze", layers.B_VACCINATIONS))
    golf = flat.where("country = 'Golf'").collect()
    fox = flat.where("country = 'Foxtrot'").collect()
    assert len(golf) == 1 and golf[0]["pos"] is None and golf[0]["readings"] is None
    assert len(fox) == 1 and fox[0]["pos"] is None and fox[0]["readings"] == 0
    assert flat.count() == 12 + 2
    alpha = sorted((r["pos"], r["date"]) for r in flat.where("country = 'Alpha'").collect())
    assert alpha[0] == (0, "2021-01-10")
    assert flat.where(F.col("rate").isNotNull()).count() == 1
