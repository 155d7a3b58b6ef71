"""Laid-out tables: partition pruning, clustering and counts (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from rows import ts, yellow
from tripyard.plans import layouts
from tripyard.session import run_dir


def test_range_ends_at_midnight_and_prunes_partitions(spark):
    rows = [
        {"VendorID": "1", "tpep_dropoff_datetime": ts("2020-03-15 00:00:00")},
        {"VendorID": "2", "tpep_dropoff_datetime": ts("2020-03-15 00:00:01")},
        {"VendorID": None, "tpep_dropoff_datetime": ts("2020-03-01 00:00:00")},
        {"VendorID": "6", "tpep_dropoff_datetime": ts("2020-04-01 00:00:00")},
        {"VendorID": "5", "tpep_dropoff_datetime": None},
    ]
    trips = yellow(spark, rows)
    path = run_dir(spark, "layout") + "/trips"
    stored = layouts.partitioned_trip_copy(trips, path)
    assert stored.count() == 5 and stored.columns[-1] == "dropoff_date"
    assert "dropoff_date=__HIVE_DEFAULT_PARTITION__" in os.listdir(path)
    lo, hi = dt.datetime(2020, 3, 1), dt.datetime(2020, 3, 15)
    laid_out = layouts.vendors_in_range(stored, lo, hi, partitioned=True)
    plain = layouts.vendors_in_range(trips, lo, hi)
    assert sorted(map(tuple, laid_out.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str) == [("1",), (None,)]
    plan = laid_out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan and "2020-03-15" in plan


def test_rows_sorted_by_vendor_inside_each_file(spark):
    rows = [{"VendorID": v, "tpep_dropoff_datetime": ts("2020-03-02 10:00:00")} for v in ["2", "1", "4", "1", "2"]]
    path = run_dir(spark, "cluster") + "/trips"
    layouts.partitioned_trip_copy(yellow(spark, rows), path)
    part = os.path.join(path, "dropoff_date=2020-03-02")
    for name in os.listdir(part):
        if name.endswith(".parquet"):
            vendors = [r[0] for r in spark.read.parquet(os.path.join(part, name)).select("VendorID").collect()]
            assert vendors == sorted(vendors)


def test_three_layouts_count_alike(spark, sf0001):
    from tripyard.plans import jobs

    got = {r["table_kind"]: tuple(r)[1:] for r in jobs.warehouse_table_layouts(spark, sf0001).collect()}
    assert set(got) == {"external", "stored", "partitioned"} and len(set(got.values())) == 1
