"""The latest-revision merge: any split, order or repetition of batches gives one table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import diff, duck
from vaxlake.config import Layout, RunContext
from vaxlake.plans.feed_jobs import (
    latest_revision_rows,
    quarantine_reports,
    unkeyed_report_rows,
    upsert_latest_revisions,
)
from vaxlake.plans.sql import reference_sql
from vaxlake.sources.tables import REPORTS, read_input


@pytest.fixture(scope="module")
def feed_rows(spark, sf001):
    return read_input(spark, sf001, REPORTS)


def test_batches_in_any_order_and_repeated_give_the_same_table(spark, sf001, feed_rows, tmp_path):
    ctx = RunContext(layout=Layout.unique(str(tmp_path / "lake")))
    parts = [feed_rows.where(F.col("report_id") % 3 == i) for i in range(3)]
    for part in (parts[2], parts[0], parts[2], parts[1]):
        published = upsert_latest_revisions(spark, part, ctx)
    got = latest_revision_rows(spark, published)
    problem = diff(got, duck(sf001), reference_sql()["latest_revision_upsert"])
    assert problem is None, problem
    rejects = unkeyed_report_rows(spark, ctx)
    assert rejects.count() == rejects.select("report_id").distinct().count()
    expected = feed_rows.where(
        F.col("iso_code").isNull() | F.try_to_date("date", "yyyy-MM-dd").isNull()
    ).select("report_id").distinct().count()
    assert rejects.count() == expected


def test_merge_rewrites_only_touched_months(spark, feed_rows, tmp_path):
    ctx = RunContext(layout=Layout.unique(str(tmp_path / "lake")))
    first = upsert_latest_revisions(spark, feed_rows, ctx)
    assert spark.sql(f"SHOW PARTITIONS {first.name}").count() > 3
    one_month = feed_rows.where(F.col("date").startswith("2021-03"))
    upsert_latest_revisions(spark, one_month, ctx)
    locs = spark.sql(f"DESCRIBE TABLE EXTENDED {first.name} PARTITION (month='2021-03')").where(
        "col_name = 'Location'"
    ).first()[1]
    other = spark.sql(f"DESCRIBE TABLE EXTENDED {first.name} PARTITION (month='2021-04')").where(
        "col_name = 'Location'"
    ).first()[1]
    assert first.folder.split("/")[-1] not in locs
    assert first.folder.split("/")[-1] in other


def test_report_quarantine_counts_add_up(spark, feed_rows, tmp_path):
    ctx = RunContext(layout=Layout.unique(str(tmp_path / "lake")))
    good, bad = quarantine_reports(spark, feed_rows, ctx)
    assert good.rows + bad.rows == feed_rows.select("report_id").distinct().count()
    reasons = {r[0] for r in bad.table(spark).select("reason").distinct().collect()}
    assert reasons <= {"missing_code", "bad_date", "published_before_date"}
