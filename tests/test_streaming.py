"""Streaming jobs: exactly-once ingest across restarts, late data, and incremental loads.

All reports and documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from vaxlake.operators.flatten import silver_readings
from vaxlake.plans import leaderboards as lb
from vaxlake.streaming import daily_latest, leaderboard, report_ingest, series_ingest
from vaxlake.streaming.schemas import REPORT_SCHEMA, SERIES_SCHEMA

T0 = dt.datetime(2021, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def report(rid, code, country, date, total, hours=24):
    published = dt.datetime.fromisoformat(date).replace(tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours) if len(date) == 10 and date[4] == "-" else T0
    return (rid, code, country, date, total, None, None, None, None, None, "api", published)


BATCH_1 = [
    report(1, "AAA", "Alpha", "2021-01-10", 100),
    report(2, "AAA", "Alpha", "2021-01-11", 150),
    report(3, "BBB", "Bravo", "2021-01-10", 120),
    report(4, "OWID_W", "World", "2021-01-10", 999),
    report(5, None, "Nobody", "2021-01-10", 5),
]
BATCH_2 = [
    report(2, "AAA", "Alpha", "2021-01-11", 150),  # a redelivered copy of an earlier message
    report(6, "BBB", "Bravo", "2021-02-01", 400),
    report(7, "AAA", "Alpha", "2021-01-10", 170, hours=24 * 40),  # a late revision
    report(8, "CCC", "Charlie", "31.01.2021", 50),
]


def _arrive(spark, rows, folder):
    spark.createDataFrame(rows, REPORT_SCHEMA).write.mode("append").parquet(folder)


@pytest.mark.parametrize("dedup,catalog", [("table", False), ("table", True), ("state", False)])
def test_report_ingest_drops_copies_across_batches_and_restarts(spark, scratch, dedup, catalog):
    src, out, cp = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/cp"
    table = f"default.bronze_reports_{abs(hash(scratch)) % 10**8}" if catalog else None

    def run():
        report_ingest.start_report_ingest(spark, src, out, cp, dedup=dedup, id_range=4, table=table).awaitTermination()

    _arrive(spark, BATCH_1, src)
    run()
    assert report_ingest.read_bronze_reports(spark, out).count() == 5
    _arrive(spark, BATCH_2, src)
    run()
    run()
    if table:
        assert sorted(r.report_id for r in spark.table(table).collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    bronze = report_ingest.read_bronze_reports(spark, out)
    ids = sorted(r.report_id for r in bronze.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8]
    assert bronze.where("report_id = 8").first()["date"] == "31.01.2021"
    assert bronze.columns[0] == "report_id" and len(bronze.columns) == 12


def test_replayed_batch_is_written_once(spark, scratch):
    """A batch handed to the sink twice (as after a failure) leaves its rows once."""
    out = f"{scratch}/bronze"
    sink = report_ingest._append_new_reports(out, 4)
    first = spark.createDataFrame(BATCH_1, REPORT_SCHEMA)
    second = spark.createDataFrame(BATCH_2, REPORT_SCHEMA)
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    ids = sorted(r.report_id for r in report_ingest.read_bronze_reports(spark, out).collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8]


def test_a_batch_is_worked_out_once(spark, scratch):
    """Writing into the folder that a batch is compared with doesn't make Spark work the batch out again."""
    rows = spark.sparkContext.accumulator(0)

    def counted(source):
        rows.add(1)
        return source

    sink = report_ingest._append_new_reports(f"{scratch}/bronze", 4, f"default.worked_out_once_{abs(hash(scratch)) % 10**8}")
    for number, batch in enumerate((BATCH_1, BATCH_2)):
        sink(spark.createDataFrame(batch, REPORT_SCHEMA).withColumn("source", F.udf(counted)("source")), number)
    assert rows.value == len(BATCH_1) + len(BATCH_2)


def test_reports_without_an_id_are_kept_each_time(spark, scratch):
    """Without an id a report can't be told to be a copy of an earlier batch's."""
    sink = report_ingest._append_new_reports(f"{scratch}/bronze", 4)
    unnamed = [report(None, "AAA", "Alpha", "2021-01-10", 100)]
    for number, batch in enumerate((BATCH_1, unnamed * 2, unnamed, BATCH_2)):
        sink(spark.createDataFrame(batch, REPORT_SCHEMA), number)
    ids = [r.report_id for r in report_ingest.read_bronze_reports(spark, f"{scratch}/bronze").collect()]
    assert sorted(ids, key=lambda i: i or 0) == [None, None, 1, 2, 3, 4, 5, 6, 7, 8]


def test_late_copies_from_older_id_ranges_are_dropped(spark, scratch):
    sink = report_ingest._append_new_reports(f"{scratch}/bronze", 4)
    first = [report(i, "AAA", "Alpha", "2021-01-10", i) for i in range(1, 20)]
    second = [report(i, "AAA", "Alpha", "2021-01-10", i) for i in (2, 2, 9, 19, 20, 31)]
    for number, batch in enumerate((first, second, second[:2])):
        sink(spark.createDataFrame(batch, REPORT_SCHEMA), number)
    ids = sorted(r.report_id for r in report_ingest.read_bronze_reports(spark, f"{scratch}/bronze").collect())
    assert ids == [*range(1, 21), 31]


def test_streaming_leaderboard_equals_batch(spark, scratch):
    src, upd, cp = f"{scratch}/in", f"{scratch}/updates", f"{scratch}/cp"
    for batch in (BATCH_1, BATCH_2):
        _arrive(spark, batch, src)
        leaderboard.start_monthly_leaderboard(spark, src, upd, cp).awaitTermination()
    got = [tuple(r) for r in leaderboard.current_leaderboard(spark, upd).collect()]
    feed = spark.createDataFrame(BATCH_1 + BATCH_2, REPORT_SCHEMA).withColumn("date", F.try_to_date("date", "yyyy-MM-dd"))
    expected = [tuple(r) for r in lb.monthly_leaderboard(feed).collect()]
    assert got == expected
    assert (2021, 1, "Alpha", 170, 1) in got


def test_compacted_leaderboard_equals_uncompacted(spark, scratch):
    src, upd, snaps, cp = f"{scratch}/in", f"{scratch}/updates", f"{scratch}/snapshots", f"{scratch}/cp"
    _arrive(spark, BATCH_1, src)
    leaderboard.start_monthly_leaderboard(spark, src, upd, cp).awaitTermination()
    assert leaderboard.compact_changes(spark, upd, snaps) == 0
    _arrive(spark, BATCH_2, src)
    leaderboard.start_monthly_leaderboard(spark, src, upd, cp).awaitTermination()
    with_snapshot = leaderboard.current_leaderboard(spark, upd, snapshots_path=snaps).collect()
    assert with_snapshot == leaderboard.current_leaderboard(spark, upd).collect()
    assert leaderboard.compact_changes(spark, upd, snaps) == 1
    assert leaderboard.compact_changes(spark, upd, snaps) == 1
    assert leaderboard.current_leaderboard(spark, upd, snapshots_path=snaps).collect() == with_snapshot


def test_stream_compacts_on_its_own(spark, scratch):
    src, upd, snaps, cp = f"{scratch}/in", f"{scratch}/updates", f"{scratch}/snapshots", f"{scratch}/cp"
    for batch in (BATCH_1, BATCH_2):
        _arrive(spark, batch, src)
        leaderboard.start_monthly_leaderboard(spark, src, upd, cp, snapshots_path=snaps, compact_every=2).awaitTermination()
    assert spark.read.parquet(snaps).agg(F.max("upto")).first()[0] == 1
    assert leaderboard.current_leaderboard(spark, upd, snapshots_path=snaps).collect() == (
        leaderboard.current_leaderboard(spark, upd).collect()
    )


def test_daily_latest_finalises_days_and_drops_late_reports(spark, scratch):
    src, out, cp = f"{scratch}/in", f"{scratch}/daily", f"{scratch}/cp"
    first = [report(1, "AAA", "Alpha", "2021-01-01", 10), report(2, "AAA", "Alpha", "2021-01-01", 12, hours=30),
             report(3, "AAA", "Alpha", "2021-01-20", 40)]
    late = [report(4, "AAA", "Alpha", "2021-01-02", 11, hours=24 * 30), report(5, "AAA", "Alpha", "2021-02-01", 60)]
    for rows in (first, late):
        _arrive(spark, rows, src)
        daily_latest.start_daily_latest(spark, src, out, cp, delay="7 days").awaitTermination()
    rows = {(r["date"].isoformat(), r["total_vaccinations"]) for r in daily_latest.read_daily_latest(spark, out).collect()}
    assert ("2021-01-01", 12) in rows  # the latest revision of the day wins
    assert all(d != "2021-01-02" for d, _ in rows)  # behind the watermark: dropped
    assert all(d != "2021-02-01" for d, _ in rows)  # not yet final


def test_daily_latest_counts_copies_once_and_sets_impossible_dates_aside(spark, scratch):
    src, out, cp, aside = f"{scratch}/in", f"{scratch}/daily", f"{scratch}/cp", f"{scratch}/aside"
    one = report(1, "AAA", "Alpha", "2021-01-01", 10)
    far = report(2, "BBB", "Bravo", "2099-01-01", 5, hours=-24 * 28_000)
    for rows in ([one, one, far], [report(3, "AAA", "Alpha", "2021-01-03", 12)], [report(4, "AAA", "Alpha", "2021-02-01", 60)], [report(5, "AAA", "Alpha", "2021-02-02", 61)]):
        _arrive(spark, rows, src)
        daily_latest.start_daily_latest(spark, src, out, cp, quarantine_path=aside).awaitTermination()
    rows = {r["date"].isoformat(): r["reports"] for r in daily_latest.read_daily_latest(spark, out).collect()}
    assert rows == {"2021-01-01": 1, "2021-01-03": 1}
    assert [r["report_id"] for r in spark.read.parquet(aside).collect()] == [2]


def test_daily_latest_remembers_open_days_not_reports(spark, scratch):
    src = f"{scratch}/in"
    _arrive(spark, [report(i, "AAA", "Alpha", "2021-01-01", i, hours=24 + i) for i in range(20)], src)
    query = daily_latest.start_daily_latest(spark, src, f"{scratch}/daily", f"{scratch}/cp")
    query.awaitTermination()
    assert sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"]) == 1


def _docs_json(path, docs):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        json.dump(docs, f, indent=2)


DOC_A = {"country": "Alpha", "iso_code": "AAA", "data": [{"date": "2021-01-01", "total_vaccinations": 1}, None]}
DOC_B = {"country": "Bravo", "iso_code": "BBB", "data": [{"date": "2021-01-02", "total_vaccinations": 2}]}
DOC_C = {"country": "Charlie", "iso_code": None, "data": []}


def test_series_ingest_is_incremental_and_fails_whole_on_bad_files(spark, scratch):
    src, bronze, silver, cp = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/cp"
    _docs_json(f"{src}/f1.json", [DOC_A, DOC_C])
    series_ingest.run_series_ingest(spark, src, bronze, silver, cp)
    assert series_ingest.read_silver(spark, silver).count() == 2
    _docs_json(f"{src}/f2.json", [DOC_B, DOC_A])
    series_ingest.run_series_ingest(spark, src, bronze, silver, cp)
    series_ingest.run_series_ingest(spark, src, bronze, silver, cp)
    got = series_ingest.read_silver(spark, silver)
    all_docs = spark.createDataFrame(
        [(d["country"], d["iso_code"], [None if r is None else (r["date"], r["total_vaccinations"]) + (None,) * 8 for r in d["data"]])
         for d in (DOC_A, DOC_C, DOC_B, DOC_A)],
        SERIES_SCHEMA,
    )
    expected = silver_readings(all_docs)
    assert sorted(map(str, got.drop("updated_at").collect())) == sorted(map(str, expected.collect()))
    assert series_ingest.read_bronze(spark, bronze).count() == 4
    with open(f"{src}/f3.json", "w") as f:
        f.write('[{"country": "Delta", "iso_code": "DDD", "data": [')  # truncated on purpose for the test
    with pytest.raises(Exception):
        series_ingest.run_series_ingest(spark, src, bronze, silver, cp)
    assert series_ingest.read_silver(spark, silver).count() == got.count()
    assert series_ingest.read_bronze(spark, bronze).count() == 4


def test_series_ingest_keeps_new_fields_in_catalog_tables(spark, scratch):
    from vaxlake.sources.catalog import create_database

    create_database(spark, "arriving", f"{scratch}/db")
    tables = ("arriving.b_vaccinations", "arriving.s_vaccinations")
    args = (f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/cp")
    _docs_json(f"{scratch}/in/f1.json", [DOC_A])
    series_ingest.run_series_ingest(spark, *args, tables=tables)
    wider = {**DOC_B, "region": "North", "data": [{**DOC_B["data"][0], "total_tests": 7}]}
    _docs_json(f"{scratch}/in/f2.json", [wider])
    series_ingest.run_series_ingest(spark, *args, tables=tables)
    rows = {(r["iso_code"], r["region"], r["total_tests"]) for r in spark.table(tables[1]).collect()}
    assert rows == {("AAA", None, None), ("BBB", "North", 7)}
    assert spark.table(tables[0]).count() == 2
