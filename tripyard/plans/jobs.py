"""Runnable jobs: each takes a session and a data root holding the raw tables.

The data root holds one Parquet table per raw feed (``yellow_trips``,
``green_trips``, ``fhv_trips``, ``taxi_zones``, ``payment_types``,
``trip_csv_lines``). Parameters of the analyses are keyword arguments with the
defaults of the standard questions. Jobs that store tables write them below a
fresh folder inside the session's shared checkpoint folder and return what they
stored, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions import month_of
from tripyard.operators.merges import high_water_filter as keep_later
from tripyard.operators.merges import high_water_mark
from tripyard.plans import (
    analyses,
    build,
    catchup,
    incremental,
    landing,
    layouts,
    marts,
    profiles,
    publish,
    quality,
    staging,
    warehouse,
)
from tripyard.schemas import FACT_CONTRACT
from tripyard.session import run_dir
from tripyard.sources import delivered
from tripyard.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

NOVEMBER_2020 = (dt.date(2020, 11, 1), dt.date(2020, 12, 1))


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def raw_feeds(spark: SparkSession, root: str) -> build.RawFeeds:
    """The raw green, yellow and for-hire feeds and the two lookups below a data root."""
    return build.RawFeeds(
        green=_t(spark, root, "green_trips"),
        yellow=_t(spark, root, "yellow_trips"),
        zones=_t(spark, root, "taxi_zones"),
        payment_types=_t(spark, root, "payment_types"),
        fhv=_t(spark, root, "fhv_trips"),
    )


# ---- analyses on the raw feeds -------------------------------------------------------------


def short_trips(spark: SparkSession, root: str, start=NOVEMBER_2020[0], end=NOVEMBER_2020[1],
                miles: float = 1.0) -> DataFrame:
    """Green trips of a period (November 2020) with distance at most ``miles``."""
    return analyses.short_trips(_t(spark, root, "green_trips"), start, end, miles)


def longest_trip_day(spark: SparkSession, root: str, cap: float = 100.0) -> DataFrame:
    """The pick-up day of the longest green trip below ``cap`` miles, and that distance."""
    return analyses.longest_trip_day(_t(spark, root, "green_trips"), cap)


def daily_max_distance(spark: SparkSession, root: str, cap: float = 100.0) -> DataFrame:
    """Longest green trip below ``cap`` miles per pick-up day."""
    return analyses.daily_max_distance(_t(spark, root, "green_trips"), cap)


def top_pickup_zone(spark: SparkSession, root: str, day: dt.date = dt.date(2020, 11, 18)) -> DataFrame:
    """The pick-up zone name with the largest exact total amount on ``day``."""
    return analyses.top_pickup_zone(_t(spark, root, "green_trips"), _t(spark, root, "taxi_zones"), day)


def daily_zone_total_amount(spark: SparkSession, root: str, day: dt.date = dt.date(2020, 11, 18)) -> DataFrame:
    """Exact total amount and trip count per pick-up zone name on ``day``."""
    return analyses.daily_zone_total_amount(_t(spark, root, "green_trips"), _t(spark, root, "taxi_zones"), day)


def largest_tip_dropoff(spark: SparkSession, root: str, pickup_location: int = 74,
                        start=NOVEMBER_2020[0], end=NOVEMBER_2020[1]) -> DataFrame:
    """Drop-off zone and tip of the best-tipped trip from the zone named like ``pickup_location``."""
    return analyses.largest_tip_dropoff(
        _t(spark, root, "green_trips"), _t(spark, root, "taxi_zones"), pickup_location, start, end
    )


def loaded_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per monthly file of the yellow and green feeds, with service, year and month."""
    return analyses.loaded_row_counts(_t(spark, root, "yellow_trips"), _t(spark, root, "green_trips"))


def zero_fare_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with a fare of exactly zero."""
    return analyses.zero_fare_trips(_t(spark, root, "yellow_trips"))


def approx_distinct_pickup_locations(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct yellow pick-up locations."""
    return analyses.approx_distinct_pickup_locations(_t(spark, root, "yellow_trips"), rsd)


def fhv_row_count(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """For-hire trips picked up in ``year``: all rows and rows with a dispatching base."""
    return analyses.fhv_row_count(_t(spark, root, "fhv_trips"), year)


def source_freshness(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2021, 1, 1)) -> DataFrame:
    """Pass, warn or error per raw feed by the age of its latest pick-up at ``as_of``."""
    feeds = {
        "green": (_t(spark, root, "green_trips"), "lpep_pickup_datetime"),
        "yellow": (_t(spark, root, "yellow_trips"), "tpep_pickup_datetime"),
        "fhv": (_t(spark, root, "fhv_trips"), "pickup_datetime"),
    }
    return analyses.source_freshness(feeds, as_of)


# ---- warehouse models as plans ---------------------------------------------------------------


def stage_green(spark: SparkSession, root: str) -> DataFrame:
    """Staged green trips (typed, lenient rate code, trip type and payment type)."""
    return staging.stage_green(_t(spark, root, "green_trips"))


def stage_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips (strictly typed)."""
    return staging.stage_yellow(_t(spark, root, "yellow_trips"))


def stage_fhv(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips (renamed; rows without a dispatching base dropped)."""
    return staging.stage_fhv(_t(spark, root, "fhv_trips"))


def trips_unioned(spark: SparkSession, root: str, window: tuple | None = None) -> DataFrame:
    """Staged green and yellow trips in one table with a service tag, optionally only pick-ups inside ``window``."""
    return warehouse.trips_unioned(
        staging.stage_green(_t(spark, root, "green_trips"), window),
        staging.stage_yellow(_t(spark, root, "yellow_trips"), window),
    )


def trips_clean(spark: SparkSession, root: str, window: tuple | None = None) -> DataFrame:
    """One trip per vendor, pick-up time, pick-up zone and service, with key and payment label."""
    return warehouse.trips_clean(trips_unioned(spark, root, window), _t(spark, root, "payment_types"))


def dim_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone dimension."""
    return warehouse.dim_zones(_t(spark, root, "taxi_zones"))


def fact_trips(spark: SparkSession, root: str, window: tuple | None = None) -> DataFrame:
    """The trip fact (full build) with both zones and the duration in minutes."""
    return warehouse.fact_trips(trips_clean(spark, root, window), dim_zones(spark, root))


def dim_vendors(spark: SparkSession, root: str) -> DataFrame:
    """The vendors present in the fact, with their names."""
    return warehouse.dim_vendors(fact_trips(spark, root))


def monthly_zone_revenue(spark: SparkSession, root: str, window: tuple | None = None) -> DataFrame:
    """The flagship: monthly revenue per pick-up zone name and service, from the raw feeds.

    With a ``window`` of whole months the rows are those of these months, and only their trips are read.
    """
    return warehouse.monthly_zone_revenue(fact_trips(spark, root, window))


def mart_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows of the monthly revenue mart."""
    return analyses.mart_row_count(monthly_zone_revenue(spark, root))


def best_zone_of_year(spark: SparkSession, root: str, service: str = "Green", year: int = 2020) -> DataFrame:
    """The pick-up zone with the most revenue for ``service`` in ``year``, from the mart."""
    mart = monthly_zone_revenue(spark, root, (dt.date(year, 1, 1), dt.date(year + 1, 1, 1)))
    return analyses.best_zone_of_year(mart, service, year)


def trips_in_month(spark: SparkSession, root: str, service: str = "Green", year: int = 2019,
                   month: int = 10) -> DataFrame:
    """Total trips of ``service`` in one month, from the mart."""
    mart = monthly_zone_revenue(spark, root, (dt.date(year, month, 1), dt.date(year + month // 12, month % 12 + 1, 1)))
    return analyses.trips_in_month(mart, service, year, month)


def stored_fact(spark: SparkSession, root: str, name: str = "fact") -> DataFrame:
    """The full-build fact stored under a fresh run folder and read back."""
    clean = warehouse.trips_clean(trips_unioned(spark, root), _t(spark, root, "payment_types"), by_time=True)
    fact = warehouse.fact_trips(clean, dim_zones(spark, root))
    return build.write_fact(fact, run_dir(spark, name) + "/fact_trips", by_time=True)


def mart_fact_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and mart trip counts per service and month, side by side."""
    fact = stored_fact(spark, root, "reconcile")
    mart = warehouse.monthly_zone_revenue(fact)
    return reconcile(fact, mart)


def reconcile(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Fact rows and mart trip counts per service and pick-up month (NULL month kept)."""
    facts = fact.groupBy("service_type", month_of(F.col("pickup_datetime")).alias("revenue_month")).agg(
        F.count(F.lit(1)).alias("fact_trips_n")
    )
    marts = mart.groupBy(F.col("service_type").alias("_s"), F.col("revenue_month").alias("_m")).agg(
        F.sum("total_monthly_trips").cast("bigint").alias("mart_trips_n")
    )
    cond = (F.col("service_type") == F.col("_s")) & F.col("revenue_month").eqNullSafe(F.col("_m"))
    joined = facts.join(marts, cond, "full")
    return joined.select(
        F.coalesce("service_type", "_s").alias("service_type"),
        F.when(F.col("service_type").isNotNull(), F.col("revenue_month")).otherwise(F.col("_m")).alias("revenue_month"),
        F.coalesce("fact_trips_n", F.lit(0)).cast("bigint").alias("fact_trips_n"),
        F.coalesce("mart_trips_n", F.lit(0)).cast("bigint").alias("mart_trips_n"),
    )


# ---- data tests -------------------------------------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Unioned trips without a pick-up time (the not-null data test; empty passes)."""
    return quality.check_not_null(trips_unioned(spark, root), "pickup_datetime")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Trip ids held by more than one unioned trip before deduplication, with counts."""
    keyed = warehouse.with_trip_id(trips_unioned(spark, root))
    return quality.check_unique(keyed, "trip_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Fact payment types outside 1 to 5, with row counts."""
    return quality.check_accepted_values(fact_trips(spark, root), "payment_type", [1, 2, 3, 4, 5])


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact pick-up and drop-off location ids with no zone, with row counts."""
    ids = F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.col(column).alias("location_id"))
        for column in ("pickup_location_id", "dropoff_location_id")
    ])
    stacked = trips_clean(spark, root).select(F.inline(ids))
    return quality.check_relationships(stacked, "location_id", dim_zones(spark, root), "location_id", "column_name")


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (vendor, pick-up time, pick-up zone, service) keys of the unioned trips."""
    cols = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]
    return quality.check_unique_combination(trips_unioned(spark, root), cols)


def warehouse_build_result(spark: SparkSession, root: str, window: tuple | None = None) -> build.BuildResult:
    """Build, store and test the warehouse under a fresh run folder; the full build result."""
    return build.build_warehouse(spark, raw_feeds(spark, root), run_dir(spark, "warehouse"), window=window)


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse and report every declared data test; the stored report also holds the run's status."""
    return warehouse_build_result(spark, root).report.drop("run_status")


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Build, store and test the whole star schema; return the stored revenue mart.

    Failing data tests are logged, and the stored report says that the run failed; use
    ``build.build_warehouse(..., fail_on_test_failure=True)`` to stop on them.
    """
    result = warehouse_build_result(spark, root)
    if result.failed:
        log.warning("warehouse build %s: %d data test(s) failed", result.status, len(result.failed))
    return result.mart


def warehouse_publish(spark: SparkSession, root: str, feeds: str = "trip_feeds",
                      schema: str = "trip_warehouse") -> DataFrame:
    """Name the raw tables in schema ``feeds``, build the warehouse as named relations of ``schema`` and list these."""
    publish.register_feeds(spark, root, feeds)
    return publish.publish_warehouse(spark, feeds, schema, run_dir(spark, "published"))


DEV_WINDOW = (dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1))


def dev_target_build(spark: SparkSession, root: str, window: tuple = DEV_WINDOW) -> DataFrame:
    """The build of the development target: only pick-ups inside ``window``."""
    raw = raw_feeds(spark, root)
    raw.fhv = None
    result = build.build_warehouse(spark, raw, run_dir(spark, "dev"), window=window)
    return result.mart


def fact_contract_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact only if it matches the declared contract; return it read back."""
    path = run_dir(spark, "contract") + "/fact_trips"
    fact = fact_trips(spark, root)
    quality.write_with_contract(fact, FACT_CONTRACT, path)
    return spark.read.parquet(path)


# ---- landing tables ----------------------------------------------------------------------------


def row_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Every raw yellow row with its landing fingerprint."""
    return landing.stamp_batch(_t(spark, root, "yellow_trips"), "yellow")


def _backfill_from_parquet(spark: SparkSession, root: str, service: str) -> DataFrame:
    table = landing.LandingTable(spark, run_dir(spark, f"{service}-landing"), service)
    stamped = landing.stamp_batch(_t(spark, root, f"{service}_trips"), service)
    table.append(stamped, order=F.col("filename"))
    return table.read()


def landing_backfill_from_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Yellow landing table loaded from the typed rows as if file by file in name order."""
    return _backfill_from_parquet(spark, root, "yellow")


def green_landing_backfill_from_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Green landing table loaded from the typed rows as if file by file in name order."""
    return _backfill_from_parquet(spark, root, "green")


def csv_file_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered CSV file: service, line count, whether it may load, first bad line."""
    return delivered.validate_files(_t(spark, root, "trip_csv_lines"))


def first_path(lines: DataFrame, service: str) -> str | None:
    """The first delivered path of a service, by name."""
    row = lines.where(delivered.service_of(F.col("path")) == F.lit(service)).agg(F.min("path")).first()
    return row[0]


def first_loadable_path(lines: DataFrame, service: str) -> str | None:
    """The first delivered path of a service, by name, whose file may load; the first of all if none may."""
    report = delivered.file_report(delivered.parse_lines(lines, service))
    row = report.agg(F.coalesce(F.min(F.when(F.col("valid"), F.col("path"))), F.min("path"))).first()
    return row[0]


def _monthly_file_ingest(spark: SparkSession, root: str, service: str, path: str | None) -> DataFrame:
    lines = _t(spark, root, "trip_csv_lines")
    path = path or first_loadable_path(lines, service)
    table = landing.LandingTable(spark, run_dir(spark, f"{service}-ingest"), service)
    for _ in range(2):
        landing.ingest_delivered(spark, lines, service, table, paths=[path])
    return table.read()


def monthly_file_ingest(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Ingest one yellow file, by default the first that may load, twice into a new table; the second load adds nothing."""
    return _monthly_file_ingest(spark, root, "yellow", path)


def green_monthly_file_ingest(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Ingest one green file, by default the first that may load, twice into a new table; the second load adds nothing."""
    return _monthly_file_ingest(spark, root, "green", path)


def multi_month_backfill(spark: SparkSession, root: str, service: str = "yellow") -> DataFrame:
    """Load every delivered file of a service in one run; invalid files are rejected whole."""
    lines = _t(spark, root, "trip_csv_lines")
    table = landing.LandingTable(spark, run_dir(spark, f"{service}-backfill"), service)
    report = landing.ingest_delivered(spark, lines, service, table, fail_on_invalid=False)
    for row in report.where(~F.col("valid")).collect():
        log.warning("rejected %s: first bad line %s", row["path"], row["first_bad_line"])
    return table.read()


def insert_only_merge(spark: SparkSession, root: str, target_year: int = 2019,
                      batch_file: str = "yellow_tripdata_2020-01.csv") -> DataFrame:
    """Merge one stamped monthly batch into a landing table built from a year of files."""
    yellow = _t(spark, root, "yellow_trips")
    table = landing.LandingTable(spark, run_dir(spark, "merge"), "yellow")
    year_rows = yellow.where(F.col("filename").startswith(f"yellow_tripdata_{target_year}-"))
    table.append(landing.stamp_batch(year_rows, "yellow"), order=F.col("filename"))
    batch = landing.stamp_batch(yellow.where(F.col("filename") == F.lit(batch_file)), "yellow")
    table.append(batch)
    return table.read()


# ---- layouts ----------------------------------------------------------------------------------


def partitioned_trip_copy(spark: SparkSession, root: str) -> DataFrame:
    """The yellow trips stored partitioned by drop-off date and sorted by vendor, read back."""
    return layouts.partitioned_trip_copy(_t(spark, root, "yellow_trips"), run_dir(spark, "layout") + "/trips")


def vendors_in_range(spark: SparkSession, root: str, lo: dt.datetime = dt.datetime(2020, 3, 1),
                     hi: dt.datetime = dt.datetime(2020, 3, 15)) -> DataFrame:
    """Distinct vendors dropped off in ``[lo, hi]``, read from the date-partitioned copy."""
    laid_out = partitioned_trip_copy(spark, root)
    return layouts.vendors_in_range(laid_out, lo, hi, partitioned=True)


def warehouse_table_layouts(spark: SparkSession, root: str) -> DataFrame:
    """An external table over the yellow trip files, a stored copy and a laid-out copy, with counts of each."""
    return layouts.warehouse_table_layouts(spark, table_path(root, "yellow_trips"), run_dir(spark, "layouts"))


# ---- incremental fact ---------------------------------------------------------------------------


def high_water_filter(spark: SparkSession, root: str,
                      target_before: dt.datetime = dt.datetime(2020, 1, 1)) -> DataFrame:
    """Clean trips later than the latest pick-up of a fact holding the trips before ``target_before``."""
    before = F.lit(target_before.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    # Removing repeated trips cannot change their latest pick-up, so the staged trips give the mark.
    target = trips_unioned(spark, root).where(F.col("pickup_datetime") < before)
    return keep_later(trips_clean(spark, root), "pickup_datetime", high_water_mark(target, "pickup_datetime"))


def fact_incremental_build(spark: SparkSession, root: str, first_through: str = "2020-06",
                           path: str | None = None) -> DataFrame:
    """Run 1 builds the fact from files up to ``first_through``; run 2 adds later pick-ups from all rows."""
    path = path or run_dir(spark, "incremental") + "/fact_trips"
    raw = raw_feeds(spark, root)
    zones_dim = warehouse.dim_zones(raw.zones)
    first = incremental.clean_trips_from(
        incremental.rows_through(raw.green, first_through), incremental.rows_through(raw.yellow, first_through),
        raw.payment_types,
    )
    incremental.run_fact(spark, first, zones_dim, path, by_time=True)
    everything = incremental.clean_trips_from(raw.green, raw.yellow, raw.payment_types)
    return incremental.run_fact(spark, everything, zones_dim, path)


def late_trip_catchup(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact incrementally, merge the trips its high-water mark skipped, and report them per month."""
    out = run_dir(spark, "catch-up")
    fact_incremental_build(spark, root, path=f"{out}/fact_trips")
    clean = warehouse.trips_clean(trips_unioned(spark, root), _t(spark, root, "payment_types"), by_id=True)
    return catchup.catch_up(spark, f"{out}/fact_trips", clean, dim_zones(spark, root), f"{out}/marts")


def ingest_then_refresh(spark: SparkSession, root: str, first_through: str = "2020-06") -> DataFrame:
    """Monthly cycle after a start from files up to ``first_through``; returns the final mart."""
    out = run_dir(spark, "cycle")
    raw = raw_feeds(spark, root)
    feeds = {"green": raw.green, "yellow": raw.yellow}
    tables = {s: landing.LandingTable(spark, f"{out}/landing_{s}", s) for s in feeds}
    for s, rows in feeds.items():
        start = incremental.rows_through(rows, first_through)
        tables[s].append(landing.stamp_batch(start, s), order=F.col("filename"))
    clean = incremental.clean_trips_from(
        tables["green"].read().drop("unique_row_id"), tables["yellow"].read().drop("unique_row_id"),
        raw.payment_types,
    )
    fact_path = f"{out}/fact_trips"
    incremental.run_fact(spark, clean, warehouse.dim_zones(raw.zones), fact_path, by_time=True)
    files = {s: incremental.monthly_files(rows) for s, rows in feeds.items()}
    later = sorted({month for by_month in files.values() for month in by_month if month > first_through})
    batches = {
        m: {s: rows.where(F.col("filename").isin(files[s].get(m, []))) for s, rows in feeds.items()} for m in later
    }
    mart = incremental.monthly_cycle(spark, tables, batches, raw.zones, raw.payment_types, fact_path, out)
    if mart is None:
        mart = warehouse.monthly_zone_revenue(build.read_fact(spark, fact_path))
    return mart


# ---- further marts ------------------------------------------------------------------------------


def zone_pair_monthly_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips, distance and revenue per pick-up and drop-off zone, month and service."""
    return marts.zone_pair_monthly_trips(fact_trips(spark, root))


def quarterly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per service, year and quarter, with year-over-year growth, from the trip fact."""
    return marts.quarterly_revenue_growth(fact_trips(spark, root))


def fhv_monthly_base_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips and shared rides per pick-up month and normalized dispatching base."""
    return marts.fhv_monthly_base_trips(stage_fhv(spark, root))


# ---- profiles -----------------------------------------------------------------------------------

YEARS_2019_2020 = (dt.date(2019, 1, 1), dt.date(2021, 1, 1))


def zone_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Typical (median) and slow (90th percentile) minutes between zones, for taxis and for-hire trips."""
    return profiles.zone_travel_times(trips_clean(spark, root), stage_fhv(spark, root), dim_zones(spark, root))


def zone_demand_profile(spark: SparkSession, root: str, start: dt.date = YEARS_2019_2020[0],
                        end: dt.date = YEARS_2019_2020[1]) -> DataFrame:
    """Mean pick-ups per zone and hour of the week in a period, to plan where cars should wait."""
    return profiles.zone_demand_profile(
        trips_clean(spark, root), stage_fhv(spark, root), dim_zones(spark, root), start, end
    )


def trips_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """What cleaning removes from the raw taxi trips per month and why, and how many have impossible values."""
    return profiles.trips_data_quality(
        _t(spark, root, "green_trips"), _t(spark, root, "yellow_trips"), trips_unioned(spark, root),
        dim_zones(spark, root),
    )
