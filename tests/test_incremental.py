"""Incremental fact runs, upserts, contracts and schema evolution (rows made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rows import green, payment_types, ts, yellow, zones
from tripyard.contracts import ContractViolation
from tripyard.operators.merges import high_water_filter, high_water_mark
from tripyard.plans import build, incremental, quality, warehouse
from tripyard.schemas import FACT_CONTRACT
from tripyard.session import run_dir


def _clean(spark, rows):
    return incremental.clean_trips_from(green(spark, []), yellow(spark, rows), payment_types(spark))


def _minute(m: str):
    return {"tpep_pickup_datetime": ts(f"2019-01-15 {m}"), "tpep_dropoff_datetime": ts("2019-01-15 13:00:00")}


def test_high_water_mark_is_strict(spark):
    target = _clean(spark, [_minute("12:00:00")])
    batch = _clean(spark, [_minute("11:59:00"), _minute("12:00:00"), _minute("12:01:00")])
    got = high_water_filter(batch, "pickup_datetime", high_water_mark(target, "pickup_datetime")).collect()
    assert [r["pickup_datetime"] for r in got] == [ts("2019-01-15 12:01:00")]


def test_empty_fact_is_a_first_build(spark):
    zones_dim = warehouse.dim_zones(zones(spark))
    path = run_dir(spark, "empty-fact") + "/fact"
    empty = warehouse.fact_trips(_clean(spark, [_minute("12:00:00")]), zones_dim).limit(0)
    build.write_fact(empty, path)
    fact = incremental.run_fact(spark, _clean(spark, [_minute("11:00:00"), {"tpep_pickup_datetime": None}]),
                                zones_dim, path)
    assert fact.count() == 2


def test_incremental_run_equals_full_build_on_ordered_input(spark):
    zones_dim = warehouse.dim_zones(zones(spark))
    early = [_minute("10:00:00"), _minute("11:00:00")]
    late = [_minute("12:00:00"), _minute("12:30:00")]
    path = run_dir(spark, "inc") + "/fact"
    incremental.run_fact(spark, _clean(spark, early), zones_dim, path)
    inc = incremental.run_fact(spark, _clean(spark, early + late), zones_dim, path)
    full = warehouse.fact_trips(_clean(spark, early + late), zones_dim)
    assert sorted(tuple(r) for r in inc.collect()) == sorted(tuple(r) for r in full.collect())


def test_upsert_replaces_matches_and_is_repeatable(spark):
    zones_dim = warehouse.dim_zones(zones(spark))
    fact = warehouse.fact_trips(_clean(spark, [_minute("10:00:00"), {"tpep_pickup_datetime": ts("2019-02-01 10:00:00")}]),
                                zones_dim)
    path = run_dir(spark, "upsert") + "/fact"
    build.write_fact(fact, path)
    batch = fact.where(F.col("pickup_datetime") < F.lit("2019-02-01").cast("timestamp_ntz")) \
        .withColumn("tip_amount", (F.col("tip_amount") + 1).cast("decimal(18,3)"))
    first = sorted((r["trip_id"], float(r["tip_amount"])) for r in incremental.upsert_fact(spark, path, batch).collect())
    again = sorted((r["trip_id"], float(r["tip_amount"])) for r in incremental.upsert_fact(spark, path, batch).collect())
    assert first == again and sorted(t for _, t in first) == [2.0, 3.0]


def test_contract_violation_writes_nothing(spark):
    zones_dim = warehouse.dim_zones(zones(spark))
    fact = warehouse.fact_trips(_clean(spark, [_minute("10:00:00")]), zones_dim)
    path = run_dir(spark, "contract") + "/fact"
    quality.write_with_contract(fact, FACT_CONTRACT, path)
    for variant in (fact.withColumn("trip_duration_minutes", F.col("trip_duration_minutes").cast("int")),
                    fact.drop("payment_type_description")):
        with pytest.raises(ContractViolation):
            quality.write_with_contract(variant, FACT_CONTRACT, path)
    stored = spark.read.parquet(path)
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in FACT_CONTRACT]
    assert stored.count() == 1


def test_append_new_columns_reads_null_for_old_rows(spark):
    zones_dim = warehouse.dim_zones(zones(spark))
    fact = warehouse.fact_trips(_clean(spark, [_minute("10:00:00"), {"tpep_pickup_datetime": ts("2020-02-01 10:00:00")}]),
                                zones_dim)
    path = run_dir(spark, "widen") + "/fact"
    old = fact.where(F.col("pickup_datetime") < F.lit("2020-01-01").cast("timestamp_ntz"))
    old.drop("trip_duration_minutes", "payment_type_description").write.parquet(path)
    out = incremental.append_with_new_columns(spark, path, fact.where(F.col("pickup_datetime") >= F.lit("2020-01-01").cast("timestamp_ntz")))
    assert out.columns[-2:] == ["trip_duration_minutes", "payment_type_description"]
    got = sorted((r["pickup_datetime"].year, r["payment_type_description"]) for r in out.collect())
    assert got == [(2019, None), (2020, "Credit card")]


def test_batch_without_matching_keys_only_adds_files(spark):
    import os

    zones_dim = warehouse.dim_zones(zones(spark))
    path = run_dir(spark, "append-only") + "/fact"
    incremental.run_fact(spark, _clean(spark, [_minute("10:00:00")]), zones_dim, path)
    local = path[len("file:"):] if path.startswith("file:") else path

    def files():
        return {os.path.join(r, f) for r, _, fs in os.walk(local) for f in fs if f.endswith(".parquet")}

    before = files()
    incremental.run_fact(spark, _clean(spark, [_minute("10:00:00"), _minute("11:00:00")]), zones_dim, path)
    after = files()
    assert before < after
    assert build.read_fact(spark, path).count() == 2


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refreshed_marts_equal_a_full_rebuild(spark):
    zones_dim = warehouse.dim_zones(zones(spark))
    early = [_minute("10:00:00"), _minute("11:00:00"), {"tpep_pickup_datetime": None}]
    late = [_minute("12:00:00"),
            {"VendorID": "2", "tpep_pickup_datetime": ts("2019-03-02 08:00:00"),
             "tpep_dropoff_datetime": ts("2019-03-02 08:30:00"), "total_amount": 20.0}]
    out = run_dir(spark, "refresh")
    path = out + "/fact"
    incremental.run_fact(spark, _clean(spark, early), zones_dim, path)
    vendors, mart = incremental.refresh_marts(spark, path, None, None, None, out + "/first")
    mark = high_water_mark(build.read_fact(spark, path), "pickup_datetime")
    incremental.run_fact(spark, _clean(spark, early + late), zones_dim, path)
    months = incremental.touched_months(spark, path, mark)
    assert [str(m) for m in months] == ["2019-01-01", "2019-03-01"]
    vendors, mart = incremental.refresh_marts(spark, path, mark, vendors, mart, out + "/second")
    fact = build.read_fact(spark, path)
    assert _rows(vendors) == _rows(warehouse.dim_vendors(fact))
    assert _rows(mart) == _rows(warehouse.monthly_zone_revenue(fact))
    assert mart.where(F.col("revenue_month").isNull()).count() == 1


def test_full_refresh_takes_back_what_later_runs_missed(spark):
    zones_dim = warehouse.dim_zones(zones(spark))
    path = run_dir(spark, "refresh-all") + "/fact"
    incremental.run_fact(spark, _clean(spark, [_minute("10:00:00"), _minute("12:00:00")]), zones_dim, path)
    every = _clean(spark, [_minute("09:00:00"), _minute("12:00:00"), {"tpep_pickup_datetime": None}])
    assert incremental.run_fact(spark, every, zones_dim, path).count() == 2
    refreshed = incremental.run_fact(spark, every, zones_dim, path, full_refresh=True)
    assert _rows(refreshed) == _rows(warehouse.fact_trips(every, zones_dim)) and refreshed.count() == 3
