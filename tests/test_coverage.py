"""Screening of implausible totals, and the plans of the coverage reports."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from vaxlake.operators.coverage import implausible_totals, world_total_by_day
from vaxlake.plans import jobs

DAY = dt.date(2021, 1, 1)


def curve(code: str, change: dict[int, float] = {}, days: int = 120, lasting: tuple[int, float] | None = None) -> list[tuple]:
    """A made-up S-shaped campaign, with some days' totals multiplied, or all from one day on raised."""
    out = []
    for i in range(days):
        total = 1_000_000 / (1 + math.exp(-(i - 50) / 10))
        if lasting and i >= lasting[0]:
            total += lasting[1]
        out.append((code, DAY + dt.timedelta(i), int(total * change.get(i, 1))))
    return out


def flagged(spark, *curves) -> set[tuple]:
    rows = spark.createDataFrame([r for c in curves for r in c] + [("N", None, 10**12), (None, DAY, 10**12)], "iso_code string, date date, total_vaccinations long")
    return {(r["iso_code"], (r["date"] - DAY).days, r["confirmed"]) for r in implausible_totals(rows).collect()}


def test_spikes_are_flagged_and_lasting_jumps_are_not(spark):
    got = flagged(
        spark,
        curve("clean"),
        curve("spikes", {20: 10, 60: 10, 61: 10, 90: 1.5}),
        curve("jump", lasting=(100, 5_000_000)),
        curve("late jump", lasting=(117, 5_000_000)),
        curve("corrected", lasting=(80, -600_000)),
        curve("dip", {70: 0.5}),
        curve("first", {0: 1000}),
        curve("last", {119: 10}),
        curve("short", {1: 1000}, days=2),
    )
    assert got == {("spikes", 20, True), ("spikes", 60, True), ("spikes", 61, True), ("spikes", 90, True), ("first", 0, True), ("last", 119, False)}


def test_planted_spikes_stand_out_in_the_given_series(spark, sf001):
    totals = jobs._readings(spark, sf001, "date", "total_vaccinations").where("total_vaccinations > 10000 and date is not null and iso_code is not null")
    clean = implausible_totals(totals)
    readings = totals.select("iso_code", "date").distinct().count()
    assert clean.count() < readings / 500
    planted = totals.selectExpr("iso_code", "date", "if(crc32(concat(iso_code, date)) % 500 = 0, total_vaccinations * 10, total_vaccinations) as total_vaccinations")
    expected = totals.where("crc32(concat(iso_code, date)) % 500 = 0").select("iso_code", "date").distinct()
    missed = expected.join(implausible_totals(planted), ["iso_code", "date"], "left_anti").count()
    assert expected.count() > 20 and missed <= 0.05 * expected.count()


def test_world_total_has_no_row_per_code_and_day(spark):
    far = [("A", dt.date(2000, 1, 1), 5), ("B", dt.date(2020, 1, 1), 7), ("B", dt.date(2020, 1, 3), 6)]
    rows = spark.createDataFrame(far, "iso_code string, date date, total_vaccinations long")
    out = world_total_by_day(rows).orderBy("date").collect()
    assert len(out) == (dt.date(2020, 1, 3) - dt.date(2000, 1, 1)).days + 1
    assert [tuple(r)[1:] for r in (out[0], out[1], out[-3], out[-2], out[-1])] == [(1, 5, 5), (0, 5, 0), (1, 12, 7), (0, 12, 0), (1, 11, -1)]
    assert world_total_by_day(rows.limit(0)).count() == 0


@pytest.mark.parametrize("job", ["coverage_milestones_job", "gold_country_month_metrics_job", "world_total_by_day_job"])
def test_odd_rows(spark, data_root, job):
    assert getattr(jobs, job)(spark, f"{data_root}/odd").count() >= 0
