"""Properties that must hold for any input, checked on generated data."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaxlake.operators.flatten import silver_readings
from vaxlake.operators.ranking import number_within, number_within_large_groups
from vaxlake.operators.series import isotonic_fit
from vaxlake.plans import leaderboards as lb
from vaxlake.streaming.schemas import SERIES_SCHEMA

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

codes = st.sampled_from(["AAA", "BBB", "OWID_W", None, "aaa"])
names = st.sampled_from(["Alpha", "Bravo", "alpha", "Alpha "])
dates = st.one_of(
    st.dates(dt.date(2021, 1, 1), dt.date(2022, 12, 31)).map(lambda d: d.isoformat()),
    st.sampled_from(["2021-02-30", "", None]),
)
reading = st.one_of(
    st.none(),
    st.fixed_dictionaries({"date": dates, "total_vaccinations": st.one_of(st.none(), st.integers(0, 5_000_000_000))}),
)
document = st.tuples(names, codes, st.one_of(st.none(), st.lists(reading, max_size=6)))


def _docs(spark, docs):
    rows = []
    for country, code, data in docs:
        arr = None if data is None else [None if r is None else (r["date"],) + (r["total_vaccinations"],) + (None,) * 8 for r in data]
        rows.append((country, code, arr))
    return spark.createDataFrame(rows, SERIES_SCHEMA)


@SETTINGS
@given(st.lists(document, max_size=8))
def test_flattened_rows_equal_summed_array_lengths(spark, docs):
    df = _docs(spark, docs)
    expected = sum(len(d) for _, _, d in docs if d)
    assert silver_readings(df).count() == expected
    assert silver_readings(df, ["date", "total_vaccinations"]).count() == expected


@SETTINGS
@given(st.lists(document, max_size=8))
def test_leaderboard_ranks_run_from_one_without_gaps(spark, docs):
    readings = silver_readings(_docs(spark, docs))
    board = lb.monthly_leaderboard(readings).collect()
    per_period: dict = {}
    for r in board:
        per_period.setdefault((r["year"], r["month"]), []).append(r["rank_vaccination"])
    for ranks in per_period.values():
        assert ranks == list(range(1, len(ranks) + 1))
        assert len(ranks) <= 10


@SETTINGS
@given(st.lists(document, max_size=8), st.lists(st.tuples(codes, st.sampled_from(["V1", "V1,V2", None, "V2, V1"])), max_size=5))
def test_aggregating_before_the_join_equals_after(spark, docs, dim_rows):
    readings = silver_readings(_docs(spark, docs))
    dim = spark.createDataFrame([(c, v) for c, v in dim_rows], "iso_code string, vaccines string").select(
        "iso_code", F.split("vaccines", ",").alias("vaccines")
    ).withColumn("qty_vaccines", F.array_size("vaccines"))
    fast = lb.yearly_max_array_key(readings, dim)
    naive = (
        lb.eligible_readings(readings)
        .join(dim, "iso_code", "left")
        .withColumn("year", F.year("date"))
        .groupBy("country", "year", "iso_code", "vaccines", "qty_vaccines")
        .agg(F.max("total_vaccinations").alias("total_vaccinations"))
    )
    assert sorted(map(str, fast.collect())) == sorted(map(str, naive.select(*fast.columns).collect()))


@SETTINGS
@given(st.lists(document, max_size=8), st.integers(1, 5))
def test_results_do_not_depend_on_partitioning(spark, docs, parts):
    df = _docs(spark, docs)
    a = lb.monthly_leaderboard(silver_readings(df)).collect()
    b = lb.monthly_leaderboard(silver_readings(df.repartition(parts))).collect()
    assert a == b


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([2021, 2022, None]), st.integers(0, 50), st.text("ab", max_size=3)), max_size=40, unique_by=lambda t: (t[0], t[2])))
def test_sliced_numbering_equals_plain_window(spark, rows):
    df = spark.createDataFrame(rows, "year int, total long, name string").repartition(3)
    order = [F.col("total").desc(), F.col("name").asc()]
    plain = number_within(df, ["year"], order, "rn").collect()
    sliced = number_within_large_groups(df, ["year"], order, "rn").collect()
    assert sorted(map(str, plain)) == sorted(map(str, sliced))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=60))
def test_isotonic_fit_laws(values):
    y = np.array(values, dtype=float)
    fit = isotonic_fit(y)
    assert np.all(np.diff(fit) >= -1e-9)
    assert abs(fit.sum() - y.sum()) < 1e-6
    if np.all(np.diff(y) >= 0):
        assert np.allclose(fit, y)
    # No nondecreasing sequence is closer: compare with a small perturbation family.
    best = ((fit - y) ** 2).sum()
    for shift in (-1.0, 1.0):
        for i in range(len(fit)):
            alt = fit.copy()
            alt[i:] += shift
            if np.all(np.diff(alt) >= 0):
                assert ((alt - y) ** 2).sum() >= best - 1e-9
