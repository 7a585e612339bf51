"""Campaign phases against every possible split, and on a made-up campaign."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np

from vaxlake.operators.phases import campaign_phases, steady_runs

MONDAY = dt.date(2021, 1, 4)


def test_runs_are_the_best_of_all_splits():
    rng = np.random.default_rng(1)
    for _ in range(30):
        pace, days = rng.choice([0, 3, 10], 9) + rng.normal(size=9), rng.integers(1, 15, 9).astype(float)

        def off(edges):
            return sum(days[a:b] @ (pace[a:b] - np.average(pace[a:b], weights=days[a:b])) ** 2 for a, b in zip(edges, edges[1:]))

        splits = [[0, *inner, 9] for n in range(9) for inner in combinations(range(1, 9), n)]
        assert steady_runs(pace, days, 0.05) == min(splits, key=lambda e: off(e) + 0.05 * off([0, 9]) * (len(e) - 1))


def test_phases_of_a_campaign(spark):
    paces = [100] * 8 + [1000] * 10 + [0] * 6 + [400] * 7
    totals = np.r_[0, np.cumsum(paces) * 7].tolist()
    rows = [("A", MONDAY + dt.timedelta(7 * i), int(t)) for i, t in enumerate(totals)]
    del rows[12]  # a week without a report
    rows += rows[:9] + [("A", MONDAY + dt.timedelta(7 * 20), 5), ("A", None, 10**12)]  # repeats, a dip and an undated total
    rows += [("B", MONDAY, 5), ("C", MONDAY, 7), ("C", MONDAY + dt.timedelta(14), 7), (None, MONDAY, 1), ("OWID_X", MONDAY, 1), ("OWID_X", MONDAY + dt.timedelta(7), 9)]
    table = spark.createDataFrame(rows, "iso_code string, date date, total_vaccinations long")
    got = sorted(tuple(r) for r in campaign_phases(table).collect())

    def day(week):
        return MONDAY + dt.timedelta(7 * week)

    assert got == [
        ("A", 1, day(0), day(8), 100.0, "start"),
        ("A", 2, day(8), day(18), 1000.0, "faster"),
        ("A", 3, day(18), day(24), 0.0, "stalled"),
        ("A", 4, day(24), day(31), 400.0, "faster"),
        ("C", 1, day(0), day(2), 0.0, "stalled"),
    ]
    assert campaign_phases(table.limit(0)).count() == 0
