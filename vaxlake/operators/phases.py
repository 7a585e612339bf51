"""Phases of steady pace in each country's vaccination campaign."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.config import TOTAL
from vaxlake.functions.predicates import eligible
from vaxlake.workspace import ship_to_executors


def steady_runs(pace: np.ndarray, days: np.ndarray, share: float) -> list[int]:
    """Where runs of steady ``pace`` begin, and the end of the last.

    The runs have the least sum of squared deviations from their own means, each value
    weighted by its ``days``, plus ``share`` of the deviation from the overall mean for each run.
    """
    pace = pace / (np.abs(pace).max() or 1)
    weight, first, second = (np.r_[0, np.cumsum(days * pace**k)] for k in range(3))
    price = share * (second[-1] - first[-1] ** 2 / weight[-1]) + 1e-9
    cost, begin = np.zeros(len(pace) + 1), np.zeros(len(pace) + 1, int)
    for end in range(1, len(pace) + 1):
        off = second[end] - second[:end] - (first[end] - first[:end]) ** 2 / (weight[end] - weight[:end])
        begin[end] = np.argmin(cost[:end] + off)
        cost[end] = cost[begin[end]] + off[begin[end]] + price
    edges = [len(pace)]
    while edges[-1]:
        edges.append(int(begin[edges[-1]]))
    return edges[::-1]


def campaign_phases(readings: DataFrame, share: float = 0.02, stalled: float = 0.05) -> DataFrame:
    """One row per code and phase: ``(iso_code, phase, starts_on, ends_on, doses_per_day, change)``.

    A phase is a run of weeks with a steady pace. It is split further only if that explains more than
    ``share`` of how much the country's pace varies. ``change`` compares it with the phase before:
    ``faster`` or ``slower``; ``start`` for the first one, and ``stalled`` for any below ``stalled`` times the
    fastest phase's pace. A phase ends on the date on which the next one starts.

    Totals that fall count as the highest so far, and weeks without a total share the next one's rise.
    Roll-ups, undated readings and codes with totals in one week only have no phases. Each task
    first reduces its readings to weeks, so a group holds one row per week of one code.
    """
    rows = readings.where(eligible() & F.col("date").isNotNull())
    weeks = rows.groupBy("iso_code", F.trunc("date", "week").alias("week")).agg(F.max("date").alias("date"), F.max(TOTAL).cast("double").alias("total"))

    def split(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("week")
        date, total = group["date"].to_numpy(), np.maximum.accumulate(group["total"].to_numpy())
        out = pd.DataFrame(columns=["iso_code", "phase", "starts_on", "ends_on", "doses_per_day", "change"])
        if len(group) < 2:
            return out
        days = np.array([d.days for d in np.diff(date)], float)
        edges = np.array(steady_runs(np.diff(total) / days, days, share))
        pace = np.diff(total[edges]) / np.add.reduceat(days, edges[:-1])
        change = np.where(np.diff(pace, prepend=0) > 0, "faster", "slower").astype(object)
        change[0] = "start"
        change[pace <= stalled * pace.max()] = "stalled"
        return out.assign(phase=np.arange(1, len(edges)), starts_on=date[edges[:-1]], ends_on=date[edges[1:]], doses_per_day=pace, change=change, iso_code=group["iso_code"].iloc[0])

    ship_to_executors(readings.sparkSession)
    return weeks.groupBy("iso_code").applyInPandas(split, "iso_code string, phase int, starts_on date, ends_on date, doses_per_day double, change string")
