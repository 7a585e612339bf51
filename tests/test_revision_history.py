"""The history of readings: late reports find their place, whatever the order of the batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import diff, duck
from vaxlake.config import Layout, RunContext
from vaxlake.operators.feed import REPORT_COLUMNS, latest_revisions
from vaxlake.operators.revisions import MEASURES, reading_versions, reported_readings
from vaxlake.plans.feed_jobs import record_revisions, revision_history_rows
from vaxlake.plans.sql import reference_sql
from vaxlake.sources.tables import REPORTS, read_input


def load(spark, folder, *batches):
    ctx = RunContext(layout=Layout.unique(str(folder)))
    for batch in batches:
        published = record_revisions(spark, batch, ctx)
    return revision_history_rows(spark, published)


def report(number: int, hour: int, total: int | None, date: str = "2021-03-05", code: str | None = "AAA") -> tuple:
    at = dt.datetime(2021, 3, 6, hour, tzinfo=dt.timezone.utc)
    return (number, code, "Aland", date, total, None, None, None, None, None, "api", at)


def test_a_late_report_splits_a_version_that_a_later_one_confirmed(spark, tmp_path):
    kinds = "long string string string long long long long long long string timestamp".split()
    schema = ", ".join(f"{c} {k}" for c, k in zip(REPORT_COLUMNS, kinds))
    first = spark.createDataFrame([report(1, 1, 10), report(2, 5, 10), report(3, 9, None), report(8, 1, 1, "2021-02-31"), report(9, 1, 1, code=None)], schema)
    late = spark.createDataFrame([report(4, 3, 7), report(5, 9, 10), report(4, 3, 7)], schema)
    rows = load(spark, tmp_path, first, late).orderBy("version").collect()
    assert [(r["version"], r["total_vaccinations"], r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour) for r in rows] == [
        (1, 10, 1, 3),
        (2, 7, 3, 5),
        (3, 10, 5, 9),
        (4, None, 9, 9),
        (5, 10, 9, None),
    ]


@pytest.mark.parametrize("order", [(0,), (2, 0, 2, 1)])
def test_any_split_and_order_gives_the_same_history(spark, sf001, tmp_path, order):
    feed = read_input(spark, sf001, REPORTS)
    parts = [feed] if len(order) == 1 else [feed.where(F.pmod(F.hash("report_id"), F.lit(3)) == i) for i in range(3)]
    history = load(spark, tmp_path, *(parts[i] for i in order))
    problem = diff(history, duck(sf001), reference_sql()["reading_revision_history"])
    assert problem is None, problem
    last = history.where("valid_to is null").select("iso_code", "date", *MEASURES)
    latest = latest_revisions(feed).select("iso_code", "date", *MEASURES)
    assert last.exceptAll(latest).count() == latest.exceptAll(last).count() == 0


def test_finding_versions_moves_the_reports_once(spark):
    kinds = "long string string string long long long long long long string timestamp".split()
    reports = spark.createDataFrame([report(1, 1, 10)], ", ".join(f"{c} {k}" for c, k in zip(REPORT_COLUMNS, kinds)))
    plan = reading_versions(reported_readings(reports))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_a_batch_is_read_for_its_rows_and_once_for_its_months(spark, tmp_path):
    """Both tables are merged by the same list of months, which a first load doesn't need."""
    kinds = "long string string string long long long long long long string timestamp".split()
    schema = ", ".join(f"{c} {k}" for c, k in zip(REPORT_COLUMNS, kinds))
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            rows.add(b.num_rows)
            yield b

    first = [report(1, 1, 10), report(2, 5, 20, "2021-04-01"), report(3, 5, 20, "2021-04-31")]
    late = [report(4, 3, 7), report(4, 3, 7), report(5, 3, 7, code=None), report(6, 2, 9, "2021-05-02")]
    history = load(spark, tmp_path, *(spark.createDataFrame(b, schema).mapInArrow(counted, schema) for b in (first, late)))
    assert rows.value == len(first) + 2 * len(late)
    found = [(str(r["date"]), r["version"], r["total_vaccinations"]) for r in history.orderBy("date", "version").collect()]
    assert found == [("2021-03-05", 1, 10), ("2021-03-05", 2, 7), ("2021-04-01", 1, 20), ("2021-05-02", 1, 9)]
