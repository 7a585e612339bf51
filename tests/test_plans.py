"""The physical plans do what the design relies on at scale."""

from __future__ import annotations

import pytest

from vaxlake.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_leaderboard_scan_reads_two_nested_fields_and_pushes_the_prefix(spark, sf001):
    text = plan(jobs.monthly_leaderboard_job(spark, sf001))
    assert "StringStartsWith(iso_code,OWID)" in text
    assert "data:array<struct<date:string,total_vaccinations:bigint>>" in text
    assert "people_vaccinated" not in text


@pytest.mark.parametrize("name", ["monthly_leaderboard_job", "yearly_leaderboard_job", "top_n_per_group_job"])
def test_top_n_is_cut_before_the_shuffle(spark, sf001, name):
    assert "WindowGroupLimit" in plan(getattr(jobs, name)(spark, sf001))


@pytest.mark.parametrize(
    "name",
    ["monthly_leaderboard_job", "yearly_leaderboard_job", "late_report_profile_job", "latest_revision_upsert_job",
     "forward_fill_totals_job", "reports_yearly_leaderboard_job", "vaccine_list_clean_job"],
)
def test_no_python_in_the_hot_path(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    text = plan(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_yearly_report_aggregates_before_joining(spark, sf001):
    text = optimized(jobs.yearly_leaderboard_job(spark, sf001))
    join_at = text.index("Join LeftOuter")
    assert "Aggregate" in text[join_at:]


def test_global_top_k_avoids_a_full_sort(spark, sf001):
    assert "TakeOrderedAndProject" in plan(jobs.global_top_k_job(spark, sf001))


def test_latest_revision_aggregates_partially(spark, sf001):
    assert "partial_max_by" in plan(jobs.reports_yearly_leaderboard_job(spark, sf001))


def test_uncut_numbering_splits_large_groups_into_ranges(spark, sf001):
    text = plan(jobs.row_number_monthly_job(spark, sf001))
    assert "_slice" in text and "_local" in text


def test_total_sort_breaks_ties_by_row(spark, sf001):
    text = plan(jobs.multi_key_sort_job(spark, sf001))
    assert "rangepartitioning" in text and "_row" in text


def test_reading_input_is_spread_only_when_it_has_few_splits(spark, sf001):
    from vaxlake.operators.flatten import spread

    wide = spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, 1, 1)
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
