"""Catching up with trips below the high-water mark (rows made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import normalize
from rows import green, payment_types, ts, yellow, zones
from tripyard.plans import build, catchup, incremental, warehouse
from tripyard.session import run_dir


def _trip(pickup, dropoff="2019-03-01 00:00:00", **more):
    return {"tpep_pickup_datetime": ts(pickup), "tpep_dropoff_datetime": ts(dropoff)} | more


def test_late_and_corrected_trips_are_merged_once(spark):
    def clean(rows):
        return incremental.clean_trips_from(green(spark, []), yellow(spark, rows), payment_types(spark))

    stored = [_trip("2019-01-10 10:00:00"), _trip("2019-02-10 10:00:00"), _trip("2019-02-11 10:00:00", None)]
    later = [
        _trip("2019-01-05 10:00:00"),                         # delivered late
        _trip(None), _trip(None, VendorID="2"),               # no pick-up time, so never above the mark
        _trip("2019-01-10 10:00:00", "2019-01-10 10:05:00"),  # an earlier drop-off replaces the stored one
        _trip("2019-02-11 10:00:00", "2019-02-11 11:00:00"),  # a drop-off where there was none
    ]
    zones_dim = warehouse.dim_zones(zones(spark))
    out = run_dir(spark, "catch-up")
    incremental.run_fact(spark, clean(stored), zones_dim, f"{out}/fact")
    every = clean(stored + later)
    report = catchup.catch_up(spark, f"{out}/fact", every, zones_dim, f"{out}/first").collect()
    assert normalize((str(r[1]), *r[2:]) for r in report) == normalize([
        ("None", 0, 2, 0, 2), ("2019-01-01", 1, 1, 1, 2), ("2019-02-01", 2, 0, 1, 2)
    ])
    fact = build.read_fact(spark, f"{out}/fact")
    assert normalize(fact.collect()) == normalize(warehouse.fact_trips(every, zones_dim).collect())
    again = catchup.catch_up(spark, f"{out}/fact", every, zones_dim, f"{out}/second")
    assert again.agg(F.sum("late_trips") + F.sum("corrected_trips"), F.sum("trips_after")).first()[:] == (0, 6)
    mart = spark.read.parquet(f"{out}/second/monthly_zone_revenue")
    assert mart.agg(F.sum("total_monthly_trips")).first()[0] == 6
