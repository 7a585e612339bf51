"""The project's reports: variety of vaccine lists, monthly and yearly leaderboards.

All leaderboards rank the *maximum* of a running total within the period, not the
amount added in it (that is ``monthly_increase_leaderboard``). Ties are broken by
ascending name (and code and list where they are keys), so a rerun ranks the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxlake.config import ROLLUP_PREFIX, TOP_N, TOTAL
from vaxlake.functions.dates import epoch_seconds, parse_date, utc_midnight_seconds
from vaxlake.functions.predicates import eligible, outside_prefix
from vaxlake.operators.aggregate import period_max
from vaxlake.operators.enrich import left_enrich
from vaxlake.operators.ranking import global_top_k, number_within, top_n_per_group


def eligible_readings(readings: DataFrame, prefix: str = ROLLUP_PREFIX, measure: str = TOTAL) -> DataFrame:
    """Readings the leaderboards rank: a code outside the roll-up prefix and a present measure."""
    return readings.where(eligible("iso_code", measure, prefix))


# ---------------------------------------------------------------- variety of vaccine lists

def _variety_order() -> list:
    return [
        F.col("qty_vaccines").desc_nulls_last(),
        F.col("location").asc_nulls_first(),
        F.col("iso_code").asc_nulls_first(),
        F.col("vaccines").asc_nulls_first(),
    ]


def top_by_variety(locations: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` locations with the longest vaccine lists, roll-ups included."""
    return global_top_k(locations, _variety_order(), n).select("location", "vaccines", "qty_vaccines")


def variety_leaders_with_ties(locations: DataFrame) -> DataFrame:
    """Every row whose list length equals the longest non-NULL length, however many tie.

    The maximum is a scalar subquery: Spark computes it once as a small aggregate and
    filters with it, with no cross join and no single-partition window.
    """
    longest = locations.agg(F.max("qty_vaccines"))
    return locations.where(F.col("qty_vaccines") == longest.scalar()).select("location", "vaccines", "qty_vaccines")


# ---------------------------------------------------------------- monthly

def monthly_max(readings: DataFrame, prefix: str = ROLLUP_PREFIX, measure: str = TOTAL) -> DataFrame:
    """Highest ``measure`` per (country, year, month) over eligible readings; NULL dates form one period."""
    return period_max(eligible_readings(readings, prefix, measure), ["country"], "date", measure, "month").select(
        "country", "year", "month", measure
    )


def monthly_leaderboard(
    readings: DataFrame, prefix: str = ROLLUP_PREFIX, n: int = TOP_N, measure: str = TOTAL
) -> DataFrame:
    """Top ``n`` countries per (year, month) by the highest ``measure`` reached (a running
    total or a running rate), ordered by year, month, rank."""
    order = [F.col(measure).desc(), F.col("country").asc()]
    ranked = top_n_per_group(monthly_max(readings, prefix, measure), ["year", "month"], order, n, "rank_vaccination")
    return ranked.select("year", "month", "country", measure, "rank_vaccination").orderBy(
        F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(), "rank_vaccination"
    )


def monthly_increase_leaderboard(readings: DataFrame, prefix: str = ROLLUP_PREFIX, n: int = TOP_N) -> DataFrame:
    """Top ``n`` countries per month by how much their running total rose since their
    previous observed month (or since 0 for their first); negative rises stay.

    The lag runs per country over its months: bounded by the number of months.
    """
    mm = monthly_max(readings.where(F.col("date").isNotNull()), prefix)
    w = Window.partitionBy("country").orderBy("year", "month")
    added = mm.withColumn("vaccinations_added", F.col(TOTAL) - F.lag(TOTAL, 1, 0).over(w))
    ranked = top_n_per_group(
        added, ["year", "month"], [F.col("vaccinations_added").desc(), F.col("country").asc()], n, "rank_vaccination"
    )
    return ranked.select("year", "month", "country", "vaccinations_added", "rank_vaccination").orderBy(
        "year", "month", "rank_vaccination"
    )


# ---------------------------------------------------------------- yearly

def yearly_max_array_key(
    readings: DataFrame, dim: DataFrame, prefix: str = ROLLUP_PREFIX, measure: str = TOTAL
) -> DataFrame:
    """Highest total per (country, year, iso_code, vaccines, qty_vaccines).

    Equivalent to joining every eligible reading to the dimension and grouping on the
    five keys, but cheaper: readings are first reduced to one row per (country, year,
    code), and only then joined to the distinct (code, list) rows. The maximum ignores
    the duplicates the join would create, so the answer is the same, while the join
    now sees one row per country and year instead of one per reading.
    """
    per_year = period_max(eligible_readings(readings, prefix, measure), ["country", "iso_code"], "date", measure, "year")
    lists = dim.select("iso_code", "vaccines", "qty_vaccines").where(F.col("iso_code").isNotNull()).distinct()
    return left_enrich(per_year, lists, "iso_code").select(
        "country", "year", "iso_code", "vaccines", "qty_vaccines", measure
    )


def _yearly_order(measure: str = TOTAL) -> list:
    return [
        F.col(measure).desc(),
        F.col("qty_vaccines").desc_nulls_last(),
        F.col("country").asc_nulls_first(),
        F.col("iso_code").asc_nulls_first(),
        F.col("vaccines").asc_nulls_first(),
    ]


def yearly_ranked(
    readings: DataFrame, dim: DataFrame, prefix: str = ROLLUP_PREFIX, n: int = TOP_N, measure: str = TOTAL
) -> DataFrame:
    """Top ``n`` yearly groups by ``measure``, then list length; keeps every key column."""
    groups = yearly_max_array_key(readings, dim, prefix, measure)
    return top_n_per_group(groups, ["year"], _yearly_order(measure), n, "rank_top")


def yearly_leaderboard(
    readings: DataFrame, dim: DataFrame, prefix: str = ROLLUP_PREFIX, n: int = TOP_N, measure: str = TOTAL
) -> DataFrame:
    """Top ``n`` countries per year by the highest ``measure`` reached, with their vaccine lists.

    List length breaks ties but is not output.
    """
    return yearly_ranked(readings, dim, prefix, n, measure).select("rank_top", "year", "country", measure, "vaccines")


def yearly_leaderboard_variety_first(
    readings: DataFrame, dim: DataFrame, prefix: str = ROLLUP_PREFIX, n: int = TOP_N
) -> DataFrame:
    """The yearly leaderboard's members re-ranked by list length first, then total."""
    members = yearly_ranked(readings, dim, prefix, n).drop("rank_top")
    order = [
        F.col("qty_vaccines").desc_nulls_last(),
        F.col(TOTAL).desc(),
        F.col("country").asc_nulls_first(),
        F.col("iso_code").asc_nulls_first(),
        F.col("vaccines").asc_nulls_first(),
    ]
    return number_within(members, ["year"], order, "rank_top").select(
        "rank_top", "year", "country", TOTAL, "vaccines"
    )


# ---------------------------------------------------------------- restatements

def leaderboard_restatement(reports: DataFrame, days: int = 7, prefix: str = ROLLUP_PREFIX, n: int = TOP_N) -> DataFrame:
    """Each month's top ``n`` as first published and as it is now, by country.

    The first edition knows the reports published up to ``days`` full days after the month's end (UTC), the
    final one all. Both editions' latest revisions come from one aggregation of the feed. A country
    that is in only one edition's top ``n`` has NULL in the other's columns.
    """
    keyed = reports.withColumn("date", parse_date("date")).where(outside_prefix("iso_code", prefix) & F.col("date").isNotNull())
    closing = utc_midnight_seconds(F.date_add(F.last_day("date"), days + 1))
    order, row = F.struct("reported_at", "report_id"), F.struct("country", TOTAL)
    latest = keyed.groupBy("iso_code", "date").agg(
        F.max_by(row, F.when(epoch_seconds("reported_at") < closing, order)).alias("first"), F.max_by(row, order).alias("final")
    )
    editions = F.array(*[F.struct(F.lit(e).alias("edition"), F.col(f"{e}.country").alias("country"), F.col(f"{e}.{TOTAL}").alias(TOTAL)) for e in ("first", "final")])
    rows = latest.select("date", editions.alias("rows")).select("date", F.inline("rows")).where(F.col(TOTAL).isNotNull())
    best = top_n_per_group(period_max(rows, ["edition", "country"]), ["edition", "year", "month"], [F.col(TOTAL).desc(), F.col("country").asc()], n, "rank")
    shown = [F.max(F.when(F.col("edition") == e, F.col(c))).alias(f"{e}_{a}") for e in ("first", "final") for c, a in (("rank", "rank"), (TOTAL, "total"))]
    return best.groupBy("year", "month", "country").agg(*shown)
