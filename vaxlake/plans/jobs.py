"""Runnable jobs over a folder of input tables (``locations``, ``vaccinations``,
``vaccination_reports``, each stored as ``<name>.parquet``).

Every function takes ``(spark, base_dir)`` and returns the job's result as a lazy
DataFrame. Jobs that publish tables write them under a fresh folder in the session's
checkpoint directory (see ``vaxlake.workspace``), with their own database names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.config import ROLLUP_PREFIX, TOP_N, TOTAL, run_timestamp
from vaxlake.functions.dates import parse_date
from vaxlake.functions.lists import clean_list, list_size, split_list
from vaxlake.functions.predicates import eligible, has_value, outside_prefix
from vaxlake.functions.stamps import stamp
from vaxlake.operators import approx, coverage, feed, phases, quality, series
from vaxlake.operators.enrich import left_enrich
from vaxlake.operators.flatten import expand_struct, explode_records, silver_readings, spread
from vaxlake.operators.ranking import global_top_k, number_within_large_groups, top_n_per_group, total_sort
from vaxlake.operators.revisions import MEASURES
from vaxlake.plans import leaderboards as lb
from vaxlake.plans import layers
from vaxlake.plans.feed_jobs import latest_revision_rows, quarantine_reports, upsert_latest_revisions
from vaxlake.sources.catalog import create_database, database_locations, publish_table, read_table, run_sql
from vaxlake.sources.files import read_json_documents, write_json_documents
from vaxlake.sources.tables import LOCATIONS, POPULATIONS, REPORTS, VACCINATIONS, read_input
from vaxlake.workspace import fresh_context, fresh_folder

READING_COLUMNS = ["country", "iso_code", "date", TOTAL]


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series documents; a table stored in fewer files than there are cores is spread first,
    since each document explodes into hundreds of readings (the scan stays pruned)."""
    return spread(read_input(spark, base_dir, VACCINATIONS))


def _locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, LOCATIONS)


def _reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report feed, spread over all cores when stored in fewer files than cores."""
    return spread(read_input(spark, base_dir, REPORTS))


def _readings(spark: SparkSession, base_dir: str, *fields: str) -> DataFrame:
    """Silver readings carrying only ``fields`` (the scan reads only those nested fields)."""
    return silver_readings(_docs(spark, base_dir), list(fields) if fields else None)


def _s_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return layers.silver_location_rows(_locations(spark, base_dir))


# ---------------------------------------------------------------- flattening and scalar functions

def explode_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element of every series document, with its 0-based position and every reading field as stored."""
    return explode_records(_docs(spark, base_dir), "data", with_pos=True)


def expand_struct_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading struct promoted to top-level columns beside its document's country and code."""
    docs = _docs(spark, base_dir)
    return expand_struct(docs.select("country", "iso_code", F.explode("data").alias("reading")), "reading")


def split_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's vaccine string cut at every comma, every piece kept as written."""
    return _locations(spark, base_dir).select("location", "iso_code", split_list("vaccines").alias("vaccines"))


def list_cardinality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of items in each location's split vaccine list (NULL for a NULL list)."""
    return _locations(spark, base_dir).select(
        "location", "iso_code", list_size(split_list("vaccines")).alias("qty_vaccines")
    )


def vaccine_list_clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vaccine lists trimmed, with empty items and later repeats removed, first-seen order kept."""
    return (
        _locations(spark, base_dir)
        .select("location", "iso_code", clean_list("vaccines").alias("vaccines"))
        .withColumn("qty_vaccines", list_size("vaccines"))
    )


def locations_per_vaccine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many distinct location codes list each cleaned vaccine item (roll-ups left out)."""
    items = (
        _locations(spark, base_dir)
        .where(outside_prefix("iso_code", ROLLUP_PREFIX))
        .select("iso_code", F.explode(clean_list("vaccines")).alias("vaccine"))
        .distinct()
    )
    return items.groupBy("vaccine").agg(F.count(F.lit(1)).alias("locations"))


def parse_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw date string in the series and the dimension, with the date it names or NULL."""
    raw = (
        _docs(spark, base_dir).select(F.explode("data.date").alias("raw_date"))
        .unionByName(_locations(spark, base_dir).select(F.col("last_observation_date").alias("raw_date")))
        .distinct()
    )
    return raw.withColumn("parsed", parse_date("raw_date"))


def extract_year_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar year and month of every distinct silver reading date."""
    dates = _readings(spark, base_dir, "date").select("date").distinct()
    return dates.select("date", F.year("date").alias("year"), F.month("date").alias("month"))


def audit_stamp_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location rows stamped with one processing timestamp for the whole run."""
    return stamp(_locations(spark, base_dir).select("location", "iso_code"), "ingest_dt", run_timestamp())


# ---------------------------------------------------------------- projections

def project_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every silver location row projected to the first report's columns, in its order."""
    return _s_location(spark, base_dir).select("location", "vaccines", "qty_vaccines")


def derive_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location rows with columns replaced in place (split list, parsed date) and one appended
    (list length); every other column passes through in its position."""
    return layers.silver_location_rows(_locations(spark, base_dir))


def qualified_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings joined to the dimension through relation aliases, picking each same-named
    column from the side it belongs to."""
    vac = _readings(spark, base_dir, "date", TOTAL).alias("vac")
    loc = _s_location(spark, base_dir).alias("loc")
    joined = vac.join(loc, F.col("vac.iso_code") == F.col("loc.iso_code"), "left")
    return joined.select(
        F.col("vac.country"),
        F.col("vac.iso_code"),
        F.col("vac.date"),
        F.col(f"vac.{TOTAL}"),
        F.col("loc.vaccines"),
        F.col("loc.qty_vaccines"),
    )


# ---------------------------------------------------------------- predicates and the join

def filter_not_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver readings whose cumulative total is present."""
    return _readings(spark, base_dir, "date", TOTAL).where(has_value(TOTAL)).select(*READING_COLUMNS)


def filter_exclude_prefix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver readings whose code is present and not a roll-up code."""
    return _readings(spark, base_dir, "date", TOTAL).where(outside_prefix("iso_code", ROLLUP_PREFIX)).select(
        *READING_COLUMNS
    )


def filter_eligible_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver readings the leaderboards rank: a non-roll-up code and a present total."""
    return _readings(spark, base_dir, "date", TOTAL).where(eligible("iso_code", TOTAL, ROLLUP_PREFIX)).select(
        *READING_COLUMNS
    )


def left_join_enrich_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every silver reading with its dimension rows' vaccine lists, readings without a match kept."""
    readings = _readings(spark, base_dir, "date", TOTAL).select(*READING_COLUMNS)
    return left_enrich(readings, _s_location(spark, base_dir), "iso_code", ["vaccines", "qty_vaccines"]).select(
        *READING_COLUMNS, "vaccines", "qty_vaccines"
    )


# ---------------------------------------------------------------- aggregation and numbering

def monthly_max_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest total each country reached in each month, over eligible readings."""
    return lb.monthly_max(_readings(spark, base_dir, "date", TOTAL))


def yearly_max_array_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest yearly total per country, code and vaccine list."""
    return lb.yearly_max_array_key(_readings(spark, base_dir, "date", TOTAL), _s_location(spark, base_dir))


def row_number_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every monthly maximum numbered within its month. A month is one group holding every
    country, so numbering is split across balanced slices of the month."""
    mm = lb.monthly_max(_readings(spark, base_dir, "date", TOTAL))
    order = [F.col(TOTAL).desc(), F.col("country").asc()]
    return number_within_large_groups(mm, ["year", "month"], order, "rank_vaccination").select(
        "country", "year", "month", TOTAL, "rank_vaccination"
    )


def row_number_two_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every yearly group numbered within its year by total, then list length; split across slices of the year."""
    ym = lb.yearly_max_array_key(_readings(spark, base_dir, "date", TOTAL), _s_location(spark, base_dir))
    order = [
        F.col(TOTAL).desc(),
        F.col("qty_vaccines").desc_nulls_last(),
        F.col("country").asc_nulls_first(),
        F.col("iso_code").asc_nulls_first(),
        F.col("vaccines").asc_nulls_first(),
    ]
    return number_within_large_groups(ym, ["year"], order, "rank_top").select(
        "country", "year", "iso_code", "vaccines", "qty_vaccines", TOTAL, "rank_top"
    )


def top_n_per_group_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's five readings with the most smoothed daily doses."""
    r = _readings(spark, base_dir, "date", "daily_vaccinations").where(
        F.col("iso_code").isNotNull() & F.col("daily_vaccinations").isNotNull()
    )
    order = [F.col("daily_vaccinations").desc(), F.col("date").asc_nulls_last()]
    return top_n_per_group(r, ["iso_code"], order, 5, "rank").select("iso_code", "rank", "date", "daily_vaccinations")


def global_top_k_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten readings with the highest totals across all data, NULL totals last."""
    order = [
        F.col(TOTAL).desc_nulls_last(),
        F.col("iso_code").asc_nulls_first(),
        F.col("date").asc_nulls_first(),
        F.col("country").asc_nulls_first(),
    ]
    return global_top_k(_readings(spark, base_dir, "date", TOTAL), order, 10).select(*READING_COLUMNS)


def multi_key_sort_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading in one total order by code, date, total and country."""
    cols = ["iso_code", "date", TOTAL, "country"]
    return total_sort(_readings(spark, base_dir, "date", TOTAL).select(*cols), [F.col(c).asc_nulls_first() for c in cols])


def preview_limit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five silver location rows under a fixed order, for inspection."""
    order = [F.col(c).asc_nulls_first() for c in ("location", "iso_code", "vaccines")]
    return global_top_k(_s_location(spark, base_dir), order, 5).select("location", "iso_code", "vaccines", "qty_vaccines")


# ---------------------------------------------------------------- reports

def top_by_variety_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten locations with the longest vaccine lists, roll-ups included."""
    return lb.top_by_variety(_s_location(spark, base_dir), TOP_N)


def variety_leaders_with_ties_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every location tied for the longest vaccine list."""
    return lb.variety_leaders_with_ties(_s_location(spark, base_dir))


def monthly_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten countries per month with the highest cumulative total reached, roll-ups excluded."""
    return lb.monthly_leaderboard(_readings(spark, base_dir, "date", TOTAL))


def monthly_per_hundred_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten per month by doses per hundred inhabitants, which compares locations of
    different sizes on one scale."""
    per_hundred = "total_vaccinations_per_hundred"
    return lb.monthly_leaderboard(_readings(spark, base_dir, "date", per_hundred), measure=per_hundred)


def yearly_per_hundred_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten countries per year with the most doses per hundred inhabitants, with their
    vaccine lists; list length breaks ties."""
    per_hundred = "total_vaccinations_per_hundred"
    readings = _readings(spark, base_dir, "date", per_hundred)
    return lb.yearly_leaderboard(readings, _s_location(spark, base_dir), measure=per_hundred)


def monthly_increase_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten countries per month whose total rose most since their previous observed month."""
    return lb.monthly_increase_leaderboard(_readings(spark, base_dir, "date", TOTAL))


def yearly_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten countries per year with the highest total, with their vaccine lists."""
    return lb.yearly_leaderboard(_readings(spark, base_dir, "date", TOTAL), _s_location(spark, base_dir))


def yearly_leaderboard_variety_first_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yearly leaderboard's members re-ranked by list length first, then total."""
    return lb.yearly_leaderboard_variety_first(_readings(spark, base_dir, "date", TOTAL), _s_location(spark, base_dir))


def approx_distinct_locations_per_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of locations reporting an eligible reading in each month."""
    r = _readings(spark, base_dir, "date", TOTAL).where(eligible("iso_code", TOTAL, ROLLUP_PREFIX))
    return approx.approx_distinct_per_month(r)


def approx_monthly_total_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of the countries' monthly maxima, per month."""
    return approx.approx_quantiles_per_month(lb.monthly_max(_readings(spark, base_dir, "date", TOTAL)))


# ---------------------------------------------------------------- series analysis

def cumulative_dips_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates on which a location's total falls below its previous reported value."""
    return series.cumulative_dips(_readings(spark, base_dir, "date", TOTAL))


def daily_increase_from_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doses between consecutive reading dates per location, and doses per day across gaps."""
    return series.daily_increase(_readings(spark, base_dir, "date", TOTAL))


def forward_fill_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day of each location's reporting span, the last known total carried forward."""
    return series.forward_fill(_readings(spark, base_dir, "date", TOTAL))


def reporting_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: first and last reading date, days reported, days missing, longest gap."""
    return series.reporting_gaps(_readings(spark, base_dir, "date"))


def monotone_series_repair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's totals repaired into the closest never-decreasing series (least squares)."""
    return series.monotone_repair(_readings(spark, base_dir, "date", TOTAL))


def next_month_total_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's total forecast for the end of the month after its last reading."""
    return series.next_month_forecast(_readings(spark, base_dir, "date", TOTAL))


def coverage_plateau_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's plateau and midpoint date from an S-shaped curve fit to its totals."""
    return series.plateau_fit(_readings(spark, base_dir, "date", TOTAL))


def implausible_total_screen_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose total is implausibly high for the location's own curve."""
    return coverage.implausible_totals(_readings(spark, base_dir, "date", TOTAL))


# ---------------------------------------------------------------- coverage

def world_total_by_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every day, all countries' latest known totals added up, and the doses added since the day before."""
    return coverage.world_total_by_day(_readings(spark, base_dir, "date", TOTAL))


def coverage_milestones_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each country had fully vaccinated 10, 40 and 70 percent of its inhabitants."""
    return coverage.coverage_milestones(_readings(spark, base_dir, "date", "people_fully_vaccinated"), read_input(spark, base_dir, POPULATIONS))


def booster_uptake_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten countries per month with the most booster doses per 100 inhabitants."""
    boosters = _readings(spark, base_dir, "date", "total_boosters").where("total_boosters is not null")
    uptake = coverage.with_uptake(boosters, read_input(spark, base_dir, POPULATIONS), "total_boosters", "boosters_per_hundred")
    return lb.monthly_leaderboard(uptake, measure="boosters_per_hundred")


def gold_country_month_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the monthly levels, doses and reporting days of every country as a gold table and read it back."""
    readings = _readings(spark, base_dir, "date", *coverage.LEVELS, coverage.PER_HUNDRED)
    return layers.country_month_gold(spark, readings, fresh_context(spark, "country-month"))


def course_completion_lag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days full vaccination runs behind first doses in each country, over the campaign."""
    return coverage.completion_lag(_readings(spark, base_dir, "date", "people_vaccinated", "people_fully_vaccinated"))


def campaign_phases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's campaign in phases of steady pace: when it sped up, slowed down or stalled."""
    return phases.campaign_phases(_readings(spark, base_dir, "date", TOTAL))


def complete_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the readings of both sources as one silver table, the series' values first, and read it back."""
    readings = _readings(spark, base_dir, "date", *coverage.LEVELS)
    return layers.complete_readings(spark, readings, _reports(spark, base_dir), fresh_context(spark, "complete-readings"))


# ---------------------------------------------------------------- dimension and series checks

def missing_code_resolution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The location code for every country name that series documents or reports give without one."""
    return quality.resolve_missing_codes(read_input(spark, base_dir, VACCINATIONS), read_input(spark, base_dir, REPORTS), _locations(spark, base_dir))


def dimension_key_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes the dimension lists more than once, and whether their vaccine lists disagree."""
    return quality.dimension_key_conflicts(_locations(spark, base_dir))


def unmatched_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading codes with no dimension row, their reading counts and date ranges."""
    return quality.unmatched_readings(_readings(spark, base_dir, "date"), _locations(spark, base_dir))


def locations_without_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension locations whose code no reading carries."""
    return quality.locations_without_readings(_locations(spark, base_dir), _readings(spark, base_dir, "date"))


def observation_date_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each location's stated last observation date against its series' last reading date."""
    return quality.observation_date_check(_locations(spark, base_dir), _readings(spark, base_dir, "date"))


def required_columns_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problems in the series schema that would stop flattening: missing, mistyped or clashing fields."""
    return quality.schema_problems_frame(spark, _docs(spark, base_dir).schema)


def reading_validation_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split readings into silver (usable) and quarantine (with a reason); return the quarantine."""
    ctx = fresh_context(spark, "reading-quarantine")
    _, rejected = layers.quarantine_series(spark, _docs(spark, base_dir), ctx)
    return rejected.table(spark).select("country", "iso_code", "raw_date", "reason")


# ---------------------------------------------------------------- the feed

def report_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report feed with redelivered copies removed, one row per report id."""
    return feed.dedup_reports(_reports(spark, base_dir)).select(*feed.REPORT_COLUMNS)


def late_report_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: reports, late and early reports, and the greatest delay in hours."""
    return feed.late_report_profile(_reports(spark, base_dir), late_days=7)


def report_volume_by_code_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten codes sending the most reports, with their share of the feed."""
    return feed.report_volume(_reports(spark, base_dir), k=10)


def report_validation_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the deduplicated feed and return the reports set aside, each with its reason."""
    ctx = fresh_context(spark, "report-quarantine")
    _, rejected = quarantine_reports(spark, _reports(spark, base_dir), ctx)
    return rejected.table(spark)


def latest_revision_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the whole feed, as one batch, into an empty latest-revision table."""
    ctx = fresh_context(spark, "latest-revisions")
    target = upsert_latest_revisions(spark, _reports(spark, base_dir), ctx)
    return latest_revision_rows(spark, target)


def feed_series_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location and day, the series' greatest total against the feed's latest revision."""
    daily = series.daily_values(_readings(spark, base_dir, "date", TOTAL), require_value=False)
    latest = feed.latest_revisions(_reports(spark, base_dir), (TOTAL,))
    return quality.reconcile_feed_with_series(daily, latest)


def reports_yearly_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yearly leaderboard computed from the latest revision of each reported reading."""
    latest = feed.latest_revisions(_reports(spark, base_dir), ("country", TOTAL))
    return lb.yearly_leaderboard(latest, _s_location(spark, base_dir))


def leaderboard_restatement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's top ten as first published, a week after its end, and as late reports have changed it."""
    return lb.leaderboard_restatement(_reports(spark, base_dir))


def series_documents_from_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the feed's latest revisions as multi-line JSON series documents and list the files' content flat."""
    latest = feed.latest_revisions(_reports(spark, base_dir), ("country", *MEASURES))
    docs = feed.documents_from_reports(latest)
    folder = write_json_documents(docs, fresh_folder(spark, "series-from-reports"))
    return layers.documents_flat(read_json_documents(spark, folder, schema=docs.schema))


# ---------------------------------------------------------------- layers and tables

def create_layer_databases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the bronze, silver and gold databases and list the location each one has.

    Both inputs of the layer load are opened first (their schemas only), so a missing one
    fails before any database exists.
    """
    for table in (LOCATIONS, VACCINATIONS):
        read_input(spark, base_dir, table)
    ctx = fresh_context(spark, "databases")
    names = [ctx.layout.database(layer) for layer in ("bronze", "silver", "gold")]
    for layer in ("bronze", "silver", "gold"):
        create_database(spark, ctx.layout.database(layer), ctx.layout.folder(layer))
    return database_locations(spark, names)


def _bronze_rows(df: DataFrame, ctx) -> DataFrame:
    """Input rows as the bronze job publishes them: unchanged, stamped with ``ingest_dt``.

    The Parquet inputs already hold exactly what the raw readers give, so jobs that start
    from bronze rows take them from there instead of publishing a bronze copy first.
    """
    return stamp(df, "ingest_dt", ctx.run_ts)


def silver_dimension_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the silver location table from the location rows and read it back."""
    ctx = fresh_context(spark, "silver-dimension")
    return layers.silver_dimension(spark, ctx, _bronze_rows(_locations(spark, base_dir), ctx)).table(spark)


def silver_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the silver readings table from the series documents and read it back."""
    ctx = fresh_context(spark, "silver-series")
    return layers.silver_series(spark, ctx, _bronze_rows(_docs(spark, base_dir), ctx)).table(spark)


def gold_published_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish both silver tables from the inputs, then build, publish and read back gold."""
    ctx = fresh_context(spark, "gold")
    layers.silver_dimension(spark, ctx, _bronze_rows(_locations(spark, base_dir), ctx))
    layers.silver_series(spark, ctx, _bronze_rows(_docs(spark, base_dir), ctx))
    return layers.gold_published(spark, ctx)


def table_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the silver location table, then read it back by its qualified name."""
    ctx = fresh_context(spark, "table-scan")
    pub = layers.silver_dimension(spark, ctx, _bronze_rows(_locations(spark, base_dir), ctx))
    return read_table(spark, pub.name)


def drop_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver readings with the run stamp dropped; naming a column the table lacks changes nothing."""
    s_vac = stamp(layers.silver_series_rows(_docs(spark, base_dir)), "updated_at", run_timestamp())
    return s_vac.drop("updated_at", "ingest_dt")


def _overwrite_twice(spark: SparkSession, base_dir: str, second) -> DataFrame:
    ctx = fresh_context(spark, "overwrite")
    create_database(spark, ctx.layout.bronze_db, ctx.layout.folder("bronze"))
    name = ctx.layout.table_name("bronze", "locations")
    path = ctx.layout.table_path("bronze", "locations")
    locations = _locations(spark, base_dir)
    publish_table(locations, name, path)
    publish_table(second(locations.where(F.col("iso_code").startswith("OWID_"))), name, path)
    return read_table(spark, name)


def table_overwrite_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the location rows, replace them with the roll-up rows, and read the table back."""
    return _overwrite_twice(spark, base_dir, lambda df: df)


def table_overwrite_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the raw location rows, replace them with typed roll-up rows (a new schema), and read back."""
    return _overwrite_twice(spark, base_dir, layers.silver_location_rows)


MONTHLY_LEADERBOARD_SPARK_SQL = """
WITH monthly AS (
  SELECT country, year(`date`) AS year, month(`date`) AS month,
         max(total_vaccinations) AS total_vaccinations
  FROM IDENTIFIER(:readings)
  WHERE iso_code IS NOT NULL AND NOT startswith(iso_code, :prefix)
    AND total_vaccinations IS NOT NULL
  GROUP BY country, year(`date`), month(`date`)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, month
                               ORDER BY total_vaccinations DESC, country ASC) AS rank_vaccination
  FROM monthly
)
SELECT year, month, country, total_vaccinations, rank_vaccination
FROM ranked
WHERE rank_vaccination <= :n
ORDER BY year NULLS FIRST, month NULLS FIRST, rank_vaccination
"""


VARIETY_SPARK_SQL = """
SELECT location, vaccines, qty_vaccines
FROM IDENTIFIER(:locations)
ORDER BY qty_vaccines DESC NULLS LAST, location, iso_code, vaccines
LIMIT :n
"""


def sql_table_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first report as SQL text over the published silver location table."""
    ctx = fresh_context(spark, "sql-scan")
    pub = layers.silver_dimension(spark, ctx, _bronze_rows(_locations(spark, base_dir), ctx))
    return run_sql(spark, VARIETY_SPARK_SQL, locations=pub.name, n=TOP_N)


def sql_report_over_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly leaderboard as SQL text over the published silver readings table."""
    ctx = fresh_context(spark, "sql-report")
    pub = layers.silver_series(spark, ctx, _bronze_rows(_docs(spark, base_dir), ctx))
    return run_sql(spark, MONTHLY_LEADERBOARD_SPARK_SQL, readings=pub.name, prefix=ROLLUP_PREFIX, n=TOP_N)
