"""Every library job with reference SQL returns what the SQL returns, at sf0.01."""

from __future__ import annotations

import pytest

from tests.support import diff, duck
from vaxlake.plans import jobs
from vaxlake.plans.sql import reference_sql

# Jobs whose row order is part of the result.
ORDERED = {"multi_key_sort", "global_top_k", "preview_limit", "report_volume_by_code", "sql_table_scan", "monthly_leaderboard", "sql_report_over_tables", "monthly_per_hundred_leaderboard", "booster_uptake_leaderboard"}

SQL = reference_sql()
NAMES = sorted(n for n in SQL if hasattr(jobs, f"{n}_job"))


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, sf001, con, name):
    df = getattr(jobs, f"{name}_job")(spark, sf001)
    problem = diff(df, con, SQL[name], ordered=name in ORDERED)
    assert problem is None, problem


def test_every_reference_has_a_job_or_file_input():
    file_input = {
        "csv_scan",
        "json_multiline_scan",
        "ingest_row_counts",
        "streaming_report_ingest",
        "streaming_monthly_leaderboard",
        "reading_revision_history",
    }
    assert set(SQL) - set(NAMES) <= file_input
