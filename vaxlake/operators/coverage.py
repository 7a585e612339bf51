"""How far countries got: monthly levels, shares of their inhabitants, and the world's total by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxlake.config import ROLLUP_PREFIX, TOTAL
from vaxlake.functions.predicates import eligible, outside_prefix
from vaxlake.operators.series import daily_values

LEVELS = (TOTAL, "people_vaccinated", "people_fully_vaccinated", "total_boosters")
PER_HUNDRED = "people_vaccinated_per_hundred"


def country_months(readings: DataFrame, prefix: str = ROLLUP_PREFIX) -> DataFrame:
    """One row per code and month with a dated reading, roll-ups left out.

    Each level is the month's greatest. ``doses_added`` is the rise of the total since the latest
    earlier month that has one, or since 0; it is negative if the total fell. ``days_reported`` counts
    dates with a total. Readings are reduced to months before the window, which holds one code's months.
    """
    rows = readings.where(outside_prefix("iso_code", prefix) & F.col("date").isNotNull())
    day = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("date"))
    months = rows.groupBy("iso_code", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.min("country").alias("country"),
        *[F.max(c).alias(c) for c in LEVELS],
        F.max(F.when(~F.isnan(PER_HUNDRED), F.col(PER_HUNDRED))).alias(PER_HUNDRED),
        # A month has few days: one bit for each reported one needs no second pass to count them.
        F.coalesce(F.bit_count(F.bit_or(F.when(F.col(TOTAL).isNotNull(), day))), F.lit(0)).cast("long").alias("days_reported"),
    )
    earlier = Window.partitionBy("iso_code").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.last(TOTAL, ignorenulls=True).over(earlier), F.lit(0))
    return months.withColumn("doses_added", F.col(TOTAL) - before)


def inhabitants(populations: DataFrame) -> DataFrame:
    """Codes whose population is known and above 0."""
    return populations.where("population > 0").select("iso_code", "population")


def coverage_milestones(readings: DataFrame, populations: DataFrame, shares: Sequence[int] = (10, 40, 70), prefix: str = ROLLUP_PREFIX) -> DataFrame:
    """The first date on which ``people_fully_vaccinated`` reached each of ``shares``, in percent of all inhabitants.

    One row per code and share, with a NULL date if it was never reached. All shares are found in
    one aggregation, which each task begins on its own readings.
    """
    people = "people_fully_vaccinated"
    rows = readings.where(outside_prefix("iso_code", prefix) & F.col("date").isNotNull() & F.col(people).isNotNull())
    wide = F.col(people).cast("decimal(20,0)") * 100
    reached = [F.min(F.when(wide >= F.col("population").cast("decimal(20,0)") * s, F.col("date"))) for s in shares]
    found = rows.join(inhabitants(populations), "iso_code").groupBy("iso_code").agg(
        F.array(*[F.struct(F.lit(s).alias("share"), r.alias("reached_on")) for s, r in zip(shares, reached)]).alias("reached")
    )
    return found.select("iso_code", F.inline("reached"))


def with_uptake(readings: DataFrame, populations: DataFrame, measure: str, name: str) -> DataFrame:
    """Readings of codes with known inhabitants, with ``measure`` per hundred of them as ``name``."""
    return readings.join(inhabitants(populations), "iso_code").withColumn(name, F.lit(100) * F.col(measure) / F.col("population"))


def world_total_by_day(readings: DataFrame, prefix: str = ROLLUP_PREFIX) -> DataFrame:
    """All countries' latest known totals added up, for every day from the first reading to the last.

    Each reading becomes the change since the code's one before, and changes are added up by date; so
    days without a reading cost nothing. Only the last step, the running sum over the calendar, runs in
    one task, on one row per day.
    """
    days = daily_values(readings.where(eligible("iso_code", TOTAL, prefix)))
    change = F.col(TOTAL) - F.lag(TOTAL, 1, 0).over(Window.partitionBy("iso_code").orderBy("date"))
    changes = days.withColumn("change", change).groupBy("date").agg(F.count(F.lit(1)).alias("locations"), F.sum("change").alias("change"))
    span = changes.agg(F.min("date").alias("a"), F.max("date").alias("b")).where("a is not null")
    calendar = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 DAY"))).alias("date"))
    full = calendar.join(changes, "date", "left").select(
        "date", F.coalesce("locations", F.lit(0)).alias("locations_reporting"), F.coalesce("change", F.lit(0)).alias("doses_added")
    )
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.select("date", "locations_reporting", F.sum("doses_added").over(upto).alias("total_vaccinations"), "doses_added")


def implausible_totals(readings: DataFrame, reach: int = 7, factor: float = 2.0, floor: float = 0.05) -> DataFrame:
    """Readings whose total stands out above the code's readings on both sides.

    Each daily total is compared with the medians of up to ``reach`` readings before and after it, so a
    few wrong neighbours don't matter. It is implausible if it exceeds the higher median by over
    ``factor`` times their distance, which is what the code normally grows in that time, and by over
    the share ``floor`` of that median. A jump that persists raises the later median and isn't flagged;
    neither is a dip, nor the time before a lasting correction downwards.

    A code's last reading has nothing after it. It is judged by the growth of the readings before it, and
    ``confirmed`` is false, as it may be the first of a lasting jump. The first reading is judged by
    those after it. Codes with fewer than three readings are left out. ``expected_total`` is the mean
    of both medians. Roll-ups are judged like any other code.
    """
    order = Window.partitionBy("iso_code").orderBy("date")
    ahead, behind = order.rowsBetween(1, reach), order.rowsBetween(-reach, -1)

    def median(values: str) -> F.Column:
        return F.try_element_at(F.array_sort(values), (F.size(values) / 2 + 1).cast("int"))

    near = daily_values(readings).select("iso_code", "date", TOTAL, F.collect_list(TOTAL).over(behind).alias("_b"), F.collect_list(TOTAL).over(ahead).alias("_a"))
    near = near.where(F.size("_a") + F.size("_b") >= 2).withColumn("before", median("_b")).withColumn("after", median("_a"))
    # With readings on one side only, their own range stands for the growth over the missing side.
    last, first = F.size("_a") == 0, F.size("_b") == 0
    spread = F.when(last, F.array_max("_b") - F.array_min("_b")).when(first, F.array_max("_a") - F.array_min("_a")).otherwise(F.abs(F.col("after") - F.col("before")))
    level = F.when(last, F.array_max("_b")).when(first, F.col("after")).otherwise(F.greatest("before", "after"))
    judged = near.select("iso_code", "date", TOTAL, "before", "after", (~last).alias("confirmed"), level.alias("level"), spread.alias("spread"))
    margin = F.greatest(F.lit(factor) * F.col("spread"), F.lit(floor) * F.col("level"))
    expected = (F.coalesce("before", "after") + F.coalesce("after", "before")) / 2
    return judged.where(F.col(TOTAL) - F.col("level") > margin).select("iso_code", "date", TOTAL, expected.alias("expected_total"), "confirmed")


def completion_lag(readings: DataFrame, prefix: str = ROLLUP_PREFIX) -> DataFrame:
    """How many days full vaccination runs behind first doses, at each new height of ``people_fully_vaccinated``.

    ``first_doses_on`` is the first date on which at least as many people had a first dose; NULL if there
    is none. It is found by one pass down a code's values, both kinds together: the earliest date
    among all first-dose values met so far.
    """
    first, full = "people_vaccinated", "people_fully_vaccinated"
    rows = readings.where(outside_prefix("iso_code", prefix) & F.col("date").isNotNull())
    days = rows.groupBy("iso_code", "date").agg(F.max(first).alias(first), F.max(full).alias(full))
    earlier = Window.partitionBy("iso_code").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    record = F.col(full) > F.greatest(F.coalesce(F.max(full).over(earlier), F.lit(0)), F.lit(0))
    nothing = F.lit(None).cast("date")
    values = F.array(
        F.struct(F.col(first).alias("people"), F.col("date").alias("seen"), nothing.alias("date")),
        F.struct(F.when(record, F.col(full)).alias("people"), nothing.alias("seen"), F.col("date").alias("date")),
    )
    down = Window.partitionBy("iso_code").orderBy(F.col("people").desc())
    met = days.select("iso_code", values.alias("values")).select("iso_code", F.inline("values")).where("people is not null")
    found = met.withColumn("first_doses_on", F.min("seen").over(down)).where("date is not null")
    return found.select("iso_code", "date", F.col("people").alias(full), "first_doses_on", F.datediff("date", "first_doses_on").alias("lag_days"))
