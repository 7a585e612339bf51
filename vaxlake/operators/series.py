"""Per-location time-series operators over cumulative totals.

Every operator first reduces readings to one value per (iso_code, date). That
aggregation combines partially on the map side, so repeated documents and hot
locations shrink before any shuffle, and every later per-code window or group holds
at most one row per calendar day of that code's span.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxlake.config import TOTAL
from vaxlake.workspace import ship_to_executors


def daily_values(readings: DataFrame, value_col: str = TOTAL, require_value: bool = True) -> DataFrame:
    """One row per (iso_code, date): the greatest value that day.

    Rows without a code or date are left out; with ``require_value`` so are rows without
    a value, otherwise a day whose values are all NULL keeps a NULL value.
    """
    cond = F.col("iso_code").isNotNull() & F.col("date").isNotNull()
    if require_value:
        cond = cond & F.col(value_col).isNotNull()
    return readings.where(cond).groupBy("iso_code", "date").agg(F.max(value_col).alias(value_col))


def _by_code() -> Window:
    return Window.partitionBy("iso_code").orderBy("date")


def cumulative_dips(readings: DataFrame) -> DataFrame:
    """Dates whose total is below the total at the code's closest earlier date."""
    w = _by_code()
    return (
        daily_values(readings)
        .withColumn("previous_date", F.lag("date").over(w))
        .withColumn("previous_total", F.lag(TOTAL).over(w))
        .where(F.col(TOTAL) < F.col("previous_total"))
        .select("iso_code", "date", TOTAL, "previous_date", "previous_total")
    )


def daily_increase(readings: DataFrame) -> DataFrame:
    """Doses between consecutive reading dates, the days between them, and doses per day."""
    w = _by_code()
    prev_date = F.lag("date").over(w)
    prev_total = F.lag(TOTAL).over(w)
    return (
        daily_values(readings)
        .withColumn("increase", F.col(TOTAL) - prev_total)
        .withColumn("days", F.datediff("date", prev_date))
        .withColumn("per_day", F.col("increase").cast("double") / F.col("days"))
        .select("iso_code", "date", TOTAL, "increase", "days", "per_day")
    )


def forward_fill(readings: DataFrame) -> DataFrame:
    """Every calendar day of each code's reporting span, the last known total carried forward.

    One pass: after reducing to one value per code and day, a single per-code window
    gives each reading day its carried-forward total and the next reading day; each
    reading day then expands (``sequence``) into itself plus the empty days before the
    next reading, which carry the same filled total. No calendar join is needed.
    """
    days = daily_values(readings, require_value=False)
    w = _by_code()
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = days.withColumn("filled_total", F.last(TOTAL, ignorenulls=True).over(upto)).withColumn(
        "_next", F.lead("date").over(w)
    )
    span_end = F.coalesce(F.date_sub("_next", 1), F.col("date"))
    expanded = marked.select(
        "iso_code",
        F.col("date").alias("_reading_day"),
        TOTAL,
        "filled_total",
        F.explode(F.sequence("date", span_end, F.expr("INTERVAL 1 DAY"))).alias("date"),
    )
    value = F.when(F.col("date") == F.col("_reading_day"), F.col(TOTAL))
    return expanded.select(
        "iso_code",
        "date",
        value.alias(TOTAL),
        "filled_total",
        (value.isNull() & F.col("filled_total").isNotNull()).alias("filled"),
    )


def reporting_gaps(readings: DataFrame) -> DataFrame:
    """Per code: first and last reading date, days reported, days missing, longest gap."""
    days = readings.where(F.col("iso_code").isNotNull() & F.col("date").isNotNull()).select("iso_code", "date").distinct()
    gap = F.datediff("date", F.lag("date").over(_by_code())) - 1
    return (
        days.withColumn("_gap", gap)
        .groupBy("iso_code")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("reading_days"),
            F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap_days"),
        )
        .withColumn(
            "missing_days",
            (F.datediff("last_date", "first_date") + 1 - F.col("reading_days")).cast("bigint"),
        )
        .select("iso_code", "first_date", "last_date", "reading_days", "missing_days", "longest_gap_days")
    )


# ---------------------------------------------------------------- isotonic repair

def isotonic_fit(values: np.ndarray) -> np.ndarray:
    """The nondecreasing sequence closest to ``values`` in least squares (pool adjacent violators).

    Equal weights. Linear time: each value is pushed once and every merge removes a block.
    """
    sums: list[float] = []
    counts: list[int] = []
    for v in values.astype(float):
        s, c = v, 1
        while sums and sums[-1] / counts[-1] > s / c:
            s += sums.pop()
            c += counts.pop()
        sums.append(s)
        counts.append(c)
    return np.repeat(np.array(sums) / np.array(counts), counts)


def _repair_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    pdf["repaired_total"] = isotonic_fit(pdf[TOTAL].to_numpy())
    return pdf


def monotone_repair(readings: DataFrame) -> DataFrame:
    """Each code's daily totals replaced by the closest never-decreasing series (least squares).

    Pool-adjacent-violators is sequential within a series, so it runs per code with
    ``applyInPandas``; each group is one code's daily values, bounded by its number of
    days, and the groups spread over all tasks.
    """
    ship_to_executors(readings.sparkSession)
    return daily_values(readings).groupBy("iso_code").applyInPandas(
        _repair_group, schema=f"iso_code string, date date, {TOTAL} bigint, repaired_total double"
    )


# ---------------------------------------------------------------- forecast

def next_month_forecast(readings: DataFrame, half_life_days: float = 10.0) -> DataFrame:
    """Forecast each code's total at the end of the month after its last reading.

    A least-squares line through all of the code's daily totals is extended to the target
    date. A day's weight halves with every ``half_life_days`` before the last reading, so recent
    days set the trend. A running total cannot fall, so the forecast never goes below the last
    total, and a falling trend counts as flat.
    """
    whole = Window.partitionBy("iso_code")
    days = daily_values(readings).withColumn("last_date", F.max("date").over(whole))
    x = F.datediff("date", "last_date").cast("double")
    y = F.col(TOTAL).cast("double")
    w = F.pow(F.lit(2.0), x / half_life_days)
    sums = days.groupBy("iso_code", "last_date").agg(
        F.max_by(TOTAL, "date").alias("last_total"),
        F.count(F.lit(1)).alias("readings_used"),
        *[F.sum(e).alias(n) for n, e in (("_w", w), ("_x", w * x), ("_y", w * y), ("_xx", w * x * x), ("_xy", w * x * y))],
    )
    spread = F.col("_w") * F.col("_xx") - F.col("_x") * F.col("_x")
    line = F.when(spread > 1e-9, (F.col("_w") * F.col("_xy") - F.col("_x") * F.col("_y")) / spread)
    fit = sums.withColumn("_slope", line).withColumn("_icpt", (F.col("_y") - F.col("_slope") * F.col("_x")) / F.col("_w"))
    target = F.last_day(F.add_months("last_date", 1))
    slope = F.greatest(F.coalesce(F.col("_slope"), F.lit(0.0)), F.lit(0.0))
    horizon = F.datediff(target, "last_date").cast("double")
    level = F.coalesce(F.col("_icpt"), F.col("last_total").cast("double"))
    forecast = F.greatest(level + slope * horizon, F.col("last_total").cast("double"))
    return fit.select(
        "iso_code",
        "last_date",
        "last_total",
        target.alias("forecast_date"),
        F.round(forecast).cast("bigint").alias("forecast_total"),
        slope.alias("trend_per_day"),
        "readings_used",
    )


# ---------------------------------------------------------------- S-curve fit

def logistic_fit(t: np.ndarray, y: np.ndarray) -> tuple[float, float, float, float]:
    """Fit ``y = K / (1 + exp(-r (t - t0)))`` by least squares; return (K, t0, r, rmse).

    For fixed (t0, r) the best K is closed-form, so (t0, r) are searched on a grid, all
    candidates at once as one matrix, then refined three times around the best point.
    K is never below the largest total seen. The midpoint may lie up to twice the series'
    span past its end.
    """
    t = t.astype(float)
    y = y.astype(float)
    span = max(t.max() - t.min(), 1.0)

    def solve(t0s: np.ndarray, rs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        with np.errstate(over="ignore"):
            s = 1.0 / (1.0 + np.exp(-rs[:, None] * (t[None, :] - t0s[:, None])))
        k = np.maximum((s @ y) / np.maximum((s * s).sum(axis=1), 1e-12), y.max())
        mse = ((y[None, :] - k[:, None] * s) ** 2).mean(axis=1)
        return k, mse

    a_grid = np.linspace(t.min() - 0.25 * span, t.max() + 2 * span, 66)
    b_grid = np.geomspace(0.5 / span, 200.0 / span, 31)
    da, lb = a_grid[1] - a_grid[0], np.log(b_grid[1] / b_grid[0])
    aa, bb = np.meshgrid(a_grid, b_grid, indexing="ij")
    aa, bb = aa.ravel(), bb.ravel()
    for _ in range(4):
        k, mse = solve(aa, bb)
        best = int(np.argmin(mse))
        a, b = aa[best], bb[best]
        aa, bb = np.meshgrid(np.linspace(a - da, a + da, 9), b * np.exp(np.linspace(-lb, lb, 9)), indexing="ij")
        aa, bb = aa.ravel(), bb.ravel()
        da, lb = da / 4, lb / 4
    return float(k[best]), float(a), float(b), float(np.sqrt(mse[best]))


def _plateau_group(pdf: pd.DataFrame) -> pd.DataFrame:
    t = pdf["day"].to_numpy()
    k, t0, r, rmse = logistic_fit(t, pdf[TOTAL].to_numpy())
    determined = len(pdf) > 3 and t0 <= t.max()
    return pd.DataFrame(
        {
            "iso_code": [pdf["iso_code"].iloc[0]],
            "plateau": [k if determined else None],
            "midpoint_day": [int(round(t0))],
            "growth_rate": [r],
            "rmse": [rmse],
            "readings": [len(pdf)],
            "determined": [determined],
        }
    )


def plateau_fit(readings: DataFrame) -> DataFrame:
    """Per code, the plateau and midpoint date of an S-shaped adoption curve fit to its totals.

    Every code with a total gets a row. Until a series has passed its midpoint, or with three
    days or fewer, many curves fit it equally well; such a fit has ``determined`` false and
    no plateau.

    The fit is an iterative least-squares search with no built-in Spark equivalent, so
    it runs per code in ``applyInPandas`` over that code's daily values (one row per
    day of its span).
    """
    ship_to_executors(readings.sparkSession)
    fit = daily_values(readings).withColumn("day", F.unix_date("date")).groupBy("iso_code").applyInPandas(
        _plateau_group,
        schema="iso_code string, plateau double, midpoint_day int, growth_rate double, rmse double, readings long, determined boolean",
    )
    return fit.select(
        "iso_code",
        "plateau",
        F.date_from_unix_date("midpoint_day").alias("midpoint_date"),
        "growth_rate",
        "rmse",
        "readings",
        "determined",
    )
