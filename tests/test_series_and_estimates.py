"""Jobs without reference SQL, checked against brute force or known curves."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from vaxlake.operators import approx, series
from vaxlake.plans import jobs
from vaxlake.plans import leaderboards as lb


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {(r["year"], r["month"]): r["locations"] for r in jobs.approx_distinct_locations_per_month_job(spark, sf001).collect()}
    readings = jobs._readings(spark, sf001, "date", "total_vaccinations")
    exact = {
        (r["y"], r["m"]): r["n"]
        for r in lb.eligible_readings(readings).where("date IS NOT NULL")
        .groupBy(F.year("date").alias("y"), F.month("date").alias("m"))
        .agg(F.count_distinct("iso_code").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= round(0.05 * n)


def test_approx_quantiles_within_rank_error(spark, sf001):
    mm = lb.monthly_max(jobs._readings(spark, sf001, "date", "total_vaccinations"))
    got = {(r["year"], r["month"]): r for r in approx.approx_quantiles_per_month(mm).collect()}
    groups: dict = {}
    for r in mm.where("year IS NOT NULL").collect():
        groups.setdefault((r["year"], r["month"]), []).append(r["total_vaccinations"])
    assert got.keys() == groups.keys()
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k]["countries"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got[k][col]
            assert v in vals
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(p - target) for p in positions) <= math.ceil(0.01 * n)


def _series(spark, points):
    return spark.createDataFrame(
        [(code, d, v) for code, d, v in points], "iso_code string, date date, total_vaccinations long"
    )


def test_forecast_extends_a_straight_line(spark):
    start = dt.date(2021, 3, 1)
    pts = [("AAA", start + dt.timedelta(days=i), 1000 + 50 * i) for i in range(31)]
    pts += [("BBB", start + dt.timedelta(days=i), 500) for i in range(10)]
    out = {r["iso_code"]: r for r in series.next_month_forecast(_series(spark, pts)).collect()}
    last = start + dt.timedelta(days=30)
    assert out["AAA"]["forecast_date"] == dt.date(2021, 4, 30)
    assert out["AAA"]["forecast_total"] == 1000 + 50 * 30 + 50 * (dt.date(2021, 4, 30) - last).days
    assert out["BBB"]["forecast_total"] == 500


def test_plateau_fit_recovers_a_known_curve(spark):
    start = dt.date(2021, 1, 1)
    k, r, mid = 2_000_000.0, 0.05, 120
    pts = [("AAA", start + dt.timedelta(days=i), int(k / (1 + math.exp(-r * (i - mid))))) for i in range(0, 300, 2)]
    out = series.plateau_fit(_series(spark, pts)).first()
    assert abs(out["plateau"] - k) / k < 0.02
    assert abs((out["midpoint_date"] - (start + dt.timedelta(days=mid))).days) <= 3


def test_plateau_fit_marks_what_a_series_cannot_tell(spark):
    start = dt.date(2021, 1, 1)
    cut = [("CUT", start + dt.timedelta(days=i), int(2_000_000 / (1 + math.exp(-0.05 * (i - 120))))) for i in range(60)]
    short = [("NEW", start + dt.timedelta(days=i), 100 * i) for i in range(4)]
    out = {r["iso_code"]: r for r in series.plateau_fit(_series(spark, cut + short)).collect()}
    assert set(out) == {"CUT", "NEW"}
    assert out["CUT"]["determined"] is False and out["CUT"]["plateau"] is None
    assert out["NEW"]["readings"] == 4


def test_monotone_repair_matches_brute_force(spark):
    vals = [5, 3, 4, 10, 8, 8, 12]
    start = dt.date(2021, 1, 1)
    pts = [("AAA", start + dt.timedelta(days=i), v) for i, v in enumerate(vals)]
    got = [r["repaired_total"] for r in series.monotone_repair(_series(spark, pts)).orderBy("date").collect()]
    # Closed form for this series: pools {5,3,4} -> 4 and {10,8,8} -> 26/3.
    assert np.allclose(got, [4, 4, 4, 26 / 3, 26 / 3, 26 / 3, 12])


def test_forecast_beats_carrying_the_last_value_on_held_out_data(spark, sf001):
    """Cut every series at one date, forecast, and compare with what was reported later."""
    readings = jobs._readings(spark, sf001, "date", "total_vaccinations")
    days = series.daily_values(readings)
    fc = series.next_month_forecast(readings.where(F.col("date") <= F.lit(dt.date(2021, 9, 15))))
    actual = (
        days.join(fc.select("iso_code", "forecast_date"), "iso_code")
        .where(F.col("date") <= F.col("forecast_date"))
        .groupBy("iso_code")
        .agg(F.max_by("total_vaccinations", "date").alias("actual"), F.max("date").alias("seen"))
    )
    scored = (
        fc.join(actual, "iso_code")
        .where((F.datediff("forecast_date", "seen") <= 3) & (F.col("actual") > 0))
        .select(
            (F.abs(F.col("forecast_total") - F.col("actual")) / F.col("actual")).alias("model"),
            (F.abs(F.col("last_total") - F.col("actual")) / F.col("actual")).alias("naive"),
        )
        .collect()
    )
    assert len(scored) >= 10
    model = float(np.median([r["model"] for r in scored]))
    naive = float(np.median([r["naive"] for r in scored]))
    assert model < naive
    assert model < 0.15


def test_plateau_fit_laws_on_real_series(spark, sf001):
    readings = jobs._readings(spark, sf001, "date", "total_vaccinations")
    peak = {r["iso_code"]: r["m"] for r in series.daily_values(readings).groupBy("iso_code").agg(
        F.max("total_vaccinations").alias("m")).collect()}
    fits = series.plateau_fit(readings).collect()
    assert {r["iso_code"] for r in fits} == {code for code, top in peak.items() if top is not None}
    for r in fits:
        assert (r["plateau"] is None) != r["determined"]
        assert r["plateau"] is None or r["plateau"] >= peak[r["iso_code"]] - 1e-6
        assert math.isfinite(r["rmse"]) and r["growth_rate"] > 0
