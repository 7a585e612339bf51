"""Edge cases of the leaderboard rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import write_raw
from vaxlake.config import Layout, RunContext
from vaxlake.plans import layers
from vaxlake.plans import leaderboards as lb

READINGS = "country string, iso_code string, date date, total_vaccinations long"
DIM = "iso_code string, vaccines string"


def _dim(spark, rows):
    df = spark.createDataFrame(rows, DIM)
    return df.withColumn("vaccines", F.split("vaccines", ",")).withColumn("qty_vaccines", F.array_size("vaccines"))


def test_duplicate_codes_with_equal_lists_collapse_and_different_lists_rank_twice(spark):
    d = dt.date(2021, 5, 1)
    readings = spark.createDataFrame([("Alpha", "AAA", d, 10), ("Bravo", "BBB", d, 20)], READINGS)
    dim = _dim(spark, [("AAA", "V1,V2"), ("AAA", "V1,V2"), ("BBB", "V1"), ("BBB", "V1,V3")])
    rows = sorted((r["country"], tuple(r["vaccines"])) for r in lb.yearly_leaderboard(readings, dim).collect())
    assert rows == [("Alpha", ("V1", "V2")), ("Bravo", ("V1",)), ("Bravo", ("V1", "V3"))]
    ranks = {tuple(r["vaccines"]): r["rank_top"] for r in lb.yearly_leaderboard(readings, dim).collect()}
    assert ranks[("V1", "V3")] == 1 and ranks[("V1",)] == 2  # equal totals: the longer list first


def test_one_name_under_two_codes(spark):
    d = dt.date(2021, 5, 1)
    readings = spark.createDataFrame([("Alpha", "AAA", d, 10), ("Alpha", "AAB", d, 30)], READINGS)
    monthly = lb.monthly_leaderboard(readings).collect()
    assert [(r["country"], r["total_vaccinations"]) for r in monthly] == [("Alpha", 30)]
    yearly = lb.yearly_leaderboard(readings, _dim(spark, [])).collect()
    assert sorted(r["total_vaccinations"] for r in yearly) == [10, 30]


def test_case_and_blank_variants_of_a_name_are_different_groups(spark):
    d = dt.date(2021, 5, 1)
    readings = spark.createDataFrame(
        [("Alpha", "AAA", d, 10), ("alpha", "AAA", d, 20), ("Alpha ", "AAA", d, 30)], READINGS
    )
    assert lb.monthly_leaderboard(readings).count() == 3


def test_empty_inputs_give_empty_reports(spark):
    readings = spark.createDataFrame([], READINGS)
    dim = _dim(spark, [])
    assert lb.monthly_leaderboard(readings).count() == 0
    assert lb.yearly_leaderboard(readings, dim).count() == 0
    assert lb.monthly_increase_leaderboard(readings).count() == 0
    assert lb.variety_leaders_with_ties(dim.withColumn("location", F.lit("x"))).count() == 0


def test_pipeline_with_ansi_off_gives_the_same_gold(spark, tmp_path):
    csv_path, json_path = write_raw(str(tmp_path / "raw"))
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    results = {}
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            ctx = RunContext(layout=Layout.unique(str(tmp_path / f"lake-{mode}")), run_ts=ts)
            results[mode] = sorted(map(str, layers.full_refresh(spark, csv_path, json_path, ctx).collect()))
            dune = spark.table(ctx.layout.table_name("silver", "s_location")).where("location = 'Dune'").first()
            assert dune["qty_vaccines"] is None  # never -1, whatever the mode
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert results["true"] == results["false"]
