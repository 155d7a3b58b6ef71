"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from tripyard.plans import catchup, incremental, jobs, landing, warehouse
from tripyard.plans.build import read_fact
from tripyard.session import run_dir
from tripyard.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_groups_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.trips_clean(spark, sf0001))
    exchange = plan.find("Exchange hashpartitioning(vendor_id")
    assert exchange >= 0
    assert "WindowGroupLimit" in plan[exchange:], "a partial group limit must run before the dedup exchange"


def test_flagship_has_two_exchanges_and_broadcast_lookups(spark, sf0001):
    plan = _plan(jobs.monthly_zone_revenue(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan


def test_mart_aggregates_partially_before_shuffle(spark, sf0001):
    plan = _plan(jobs.monthly_zone_revenue(spark, sf0001))
    first_exchange = plan.find("Exchange hashpartitioning(_groupingexpression")
    assert first_exchange >= 0 and "partial_sum(fare_amount" in plan[first_exchange:]


def test_backfill_combines_keys_map_side(spark, sf0001):
    stamped = landing.stamp_batch(read_table(spark, sf0001, "yellow_trips"), "yellow")
    plan = _plan(landing.backfill_rows(stamped))
    assert "partial_min" in plan and "LeftSemi" in plan


def test_period_filters_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.short_trips(spark, sf0001))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), IsNotNull(trip_distance), GreaterThanOrEqual(" in plan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,trip_distance:double>" in plan


def test_top_one_is_take_ordered(spark, sf0001):
    plan = _plan(jobs.top_pickup_zone(spark, sf0001, dt.date(2020, 11, 18)))
    assert "TakeOrderedAndProject" in plan


def _stored_files(spark, make, settings=None) -> tuple[list[str], set[str]]:
    """Parquet files of a stored table and its partition folders, with every shuffle partition kept a task."""
    # Small data would be coalesced into one task, hiding the layout.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", **(settings or {})}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        files = [f for f in make().inputFiles() if f.endswith(".parquet")]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    return files, {f.rsplit("/", 2)[-2] for f in files}


def test_fact_months_are_written_as_contiguous_slices(spark, sf0001):
    files, months = _stored_files(spark, lambda: jobs.stored_fact(spark, sf0001, "layout"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(months) > tasks
    # Each task writes one contiguous range of months, so files <= months + tasks - 1 (not tasks x months).
    assert len(files) <= len(months) + tasks - 1, (len(files), len(months))


def test_landing_months_are_written_as_contiguous_slices(spark, sf0001):
    # Small joins would be broadcast, keeping the single scan task; large data shuffles them.
    files, months = _stored_files(spark, lambda: jobs.landing_backfill_from_parquet(spark, sf0001),
                                  {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(months) > tasks
    assert len(files) <= len(months) + tasks - 1, (len(files), len(months))


def _scans(df):
    """What the Parquet scans of a plan push down, one line per scan."""
    session = df.sparkSession
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(df)
    finally:
        session.conf.unset("spark.sql.maxMetadataStringLength")
    return [line for line in plan.splitlines() if "FileScan parquet" in line and "pickup_datetime" in line]


def test_monthly_files_are_picked_by_name_in_the_scan(spark, sf0001):
    yellow = read_table(spark, sf0001, "yellow_trips")
    early = incremental.rows_through(yellow, "2019-02")
    (scan,) = _scans(early.select("tpep_pickup_datetime"))
    assert "In(filename, [yellow_tripdata_2019-01.csv,yellow_tripdata_2019-02.csv])" in scan
    assert early.count() == yellow.where("filename < 'yellow_tripdata_2019-03'").count() > 0


def test_marts_of_a_period_read_only_its_trips(spark, sf0001):
    for df in (jobs.trips_in_month(spark, sf0001), jobs.best_zone_of_year(spark, sf0001)):
        scans = _scans(df)
        assert scans and all("GreaterThanOrEqual" in s and "LessThan(" in s for s in scans)


def test_stored_fact_is_shuffled_once(spark, sf0001):
    raw = jobs.raw_feeds(spark, sf0001)
    clean = incremental.clean_trips_from(raw.green, raw.yellow, raw.payment_types)
    plan = _plan(warehouse.fact_trips(clean, warehouse.dim_zones(raw.zones)))
    assert plan.count("Exchange rangepartitioning(pickup_datetime") == 1 and "Exchange hashpartitioning" not in plan
    folder = run_dir(spark, "one-shuffle") + "/fact"
    incremental.run_fact(spark, clean, warehouse.dim_zones(raw.zones), folder, by_time=True)
    files = list(Path(folder).glob("pickup_month=*/*.parquet"))
    months = {file.parent for file in files}
    assert len(files) <= len(months) + 8, "a month must be stored as few files"


def test_clean_trips_are_shuffled_once_to_find_missed_ones(spark, sf0001):
    trips, payments = jobs.trips_unioned(spark, sf0001), read_table(spark, sf0001, "payment_types")
    clean = warehouse.trips_clean(trips, payments, by_id=True)
    fact = read_fact(spark, jobs.stored_fact(spark, sf0001, "known").inputFiles()[0].rsplit("/", 2)[0])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the stored fact were large
    try:
        plan = _plan(catchup.missed_trips(fact, clean))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2, "one shuffle of the clean trips and one of the stored keys"
    assert clean.exceptAll(warehouse.trips_clean(trips, payments)).isEmpty()
