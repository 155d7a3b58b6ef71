"""Warehouse models on small hand-made trips (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rows import green, payment_types, ts, yellow, zones
from tripyard.plans import analyses, build, quality, staging, warehouse
from tripyard.session import run_dir


def _fact(spark, green_rows, yellow_rows, window=None):
    g = staging.stage_green(green(spark, green_rows), window)
    y = staging.stage_yellow(yellow(spark, yellow_rows), window)
    clean = warehouse.trips_clean(warehouse.trips_unioned(g, y), payment_types(spark))
    return warehouse.fact_trips(clean, warehouse.dim_zones(zones(spark)))


def test_dedup_keeps_earliest_dropoff_null_last(spark):
    rows = [
        {"tpep_dropoff_datetime": None},
        {"tpep_dropoff_datetime": ts("2019-01-15 10:20:00")},
        {"tpep_dropoff_datetime": ts("2019-01-15 10:10:00"), "tip_amount": 7.0},
    ]
    fact = _fact(spark, [], rows)
    got = fact.collect()
    assert len(got) == 1
    assert got[0]["dropoff_datetime"] == ts("2019-01-15 10:10:00") and float(got[0]["tip_amount"]) == 7.0


def test_dedup_ties_are_repeatable(spark):
    rows = [{"tip_amount": 3.0}, {"tip_amount": 1.0}, {"tip_amount": 2.0}]
    first = [r.asDict() for r in _fact(spark, [], rows).collect()]
    second = [r.asDict() for r in _fact(spark, [], list(reversed(rows))).collect()]
    assert first == second and float(first[0]["tip_amount"]) == 1.0


def test_unknown_zone_group_and_orphan_relationship(spark):
    rows = [{"PULocationID": None}, {"PULocationID": "999", "tpep_pickup_datetime": ts("2019-01-16 10:00:00")}]
    fact = _fact(spark, [], rows)
    mart = warehouse.monthly_zone_revenue(fact).collect()
    assert [(r["pickup_zone"], r["total_monthly_trips"]) for r in mart] == [("Unknown Zone", 2)]
    bad = quality.check_relationships(fact, "pickup_location_id", warehouse.dim_zones(zones(spark)), "location_id")
    assert [(r["pickup_location_id"], r["n"]) for r in bad.collect()] == [(999, 1)]


def test_payment_labels_and_accepted_values(spark):
    rows = [
        {"payment_type": None, "tpep_pickup_datetime": ts("2019-01-15 10:00:00")},
        {"payment_type": 6, "tpep_pickup_datetime": ts("2019-01-15 11:00:00")},
        {"payment_type": 9, "tpep_pickup_datetime": ts("2019-01-15 12:00:00")},
    ]
    fact = _fact(spark, [], rows)
    got = sorted((r["payment_type"], r["payment_type_description"]) for r in fact.collect())
    assert got == [(0, "Unknown"), (6, "Voided trip"), (9, "Unknown")]
    bad = quality.check_accepted_values(fact, "payment_type", [1, 2, 3, 4, 5])
    assert sorted((r["payment_type"], r["n"]) for r in bad.collect()) == [(0, 1), (6, 1), (9, 1)]


def test_same_named_zones_merge_and_na_is_text(spark):
    rows = [
        {"PULocationID": "56", "tpep_pickup_datetime": ts("2019-01-15 10:00:00")},
        {"PULocationID": "57", "tpep_pickup_datetime": ts("2019-01-15 11:00:00")},
        {"PULocationID": "265", "tpep_pickup_datetime": ts("2019-01-15 12:00:00")},
    ]
    mart = warehouse.monthly_zone_revenue(_fact(spark, [], rows))
    assert sorted((r["pickup_zone"], r["total_monthly_trips"]) for r in mart.collect()) == [("NA", 1), ("Zone 56", 2)]


def test_ehail_sums_null_for_green_zero_for_yellow(spark):
    mart = warehouse.monthly_zone_revenue(_fact(spark, [{}], [{}])).collect()
    fees = {r["service_type"]: r["revenue_monthly_ehail_fee"] for r in mart}
    assert fees["Green"] is None and float(fees["Yellow"]) == 0.0


def test_green_lenient_yellow_strict_rate_code(spark):
    g = staging.stage_green(green(spark, [{"RatecodeID": "x"}, {"RatecodeID": " 2"}]))
    assert sorted([r["rate_code_id"] for r in g.collect()], key=str) == [2, None]
    y = staging.stage_yellow(yellow(spark, [{"RatecodeID": "x"}]))
    try:
        y.collect()
        raise AssertionError("a bad yellow rate code must fail the job")
    except Exception as exc:
        assert "cannot cast" in str(exc)


def test_dev_window_keeps_only_window(spark):
    rows = [
        {"tpep_pickup_datetime": ts("2019-01-31 23:59:59")},
        {"tpep_pickup_datetime": ts("2019-02-01 00:00:00")},
        {"tpep_pickup_datetime": None},
    ]
    window = (dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1))
    fact = _fact(spark, [], rows, window)
    assert [r["pickup_datetime"] for r in fact.collect()] == [ts("2019-01-31 23:59:59")]


def test_top_tip_ties_go_to_first_zone_and_null_never_wins(spark):
    rows = [
        {"tip_amount": None, "DOLocationID": "1", "lpep_pickup_datetime": ts("2020-11-02 10:00:00")},
        {"tip_amount": 5.0, "DOLocationID": "20", "lpep_pickup_datetime": ts("2020-11-03 10:00:00")},
        {"tip_amount": 5.0, "DOLocationID": "10", "lpep_pickup_datetime": ts("2020-11-04 10:00:00")},
    ]
    best = analyses.largest_tip_dropoff(
        green(spark, rows), zones(spark), 74, dt.date(2020, 11, 1), dt.date(2020, 12, 1)
    ).collect()
    assert [(r["dropoff_zone"], r["tip_amount"]) for r in best] == [("Zone 10", 5.0)]


def test_vendor_dimension_names(spark):
    fact = _fact(spark, [], [{"VendorID": "5"}, {"VendorID": "2", "tpep_pickup_datetime": ts("2019-01-02 00:00:00")}])
    got = sorted((r["vendor_id"], r["vendor_name"]) for r in warehouse.dim_vendors(fact).collect())
    assert got == [(2, "VeriFone Inc."), (5, None)]


def test_flagship_plan_is_native(spark, sf0001):
    from tripyard.plans import jobs

    plan = jobs.monthly_zone_revenue(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    from tripyard.plans import jobs

    plan = jobs.zero_fare_trips(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<fare_amount:double>" in plan
    assert "GreaterThanOrEqual(fare_amount,-0.0), LessThanOrEqual(fare_amount,0.0)" in plan


def test_mart_counts_add_up_to_fact(spark, sf0001):
    from tripyard.plans import jobs

    fact = jobs.fact_trips(spark, sf0001)
    mart = warehouse.monthly_zone_revenue(fact)
    assert mart.agg(F.sum("total_monthly_trips")).first()[0] == fact.count()


def test_build_without_stored_staging_gives_same_mart(spark, sf0001):
    from tripyard.plans import build, jobs
    from tripyard.session import run_dir

    raw = jobs.raw_feeds(spark, sf0001)
    lean = build.build_warehouse(spark, raw, run_dir(spark, "lean"), run_tests=False, store_staging=False)
    assert not lean.tables["trips_unioned"].inputFiles()[0].endswith("trips_unioned")
    full = jobs.monthly_zone_revenue(spark, sf0001)
    assert sorted(map(tuple, lean.mart.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_fact_digests_are_stored_compactly_and_settings_kept(spark):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, folder = spark.conf.get(setting), run_dir(spark, "compact")
    trips = [{"tpep_pickup_datetime": ts(f"{2019 + n // 12}-{n % 12 + 1:02d}-01 10:00:00")} for n in range(20)]
    fact = _fact(spark, [], trips).coalesce(1)  # more months in one task than it writes side by side
    assert build.write_fact(fact, folder, by_time=True).exceptAll(fact).isEmpty()
    assert spark.conf.get(setting) == before
    files = [pq.ParquetFile(file).metadata for file in Path(folder).glob("pickup_month=*/*.parquet")]
    assert len(files) == 20 and {file.row_group(0).column(0).compression for file in files} == {"ZSTD"}
