"""Landing tables: insert-only merges, backfills and reruns (rows made up for the tests)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from rows import ts, yellow
from tripyard.operators.merges import merge_files
from tripyard.plans import landing
from tripyard.session import run_dir


def _table(spark):
    return landing.LandingTable(spark, run_dir(spark, f"test-{uuid.uuid4().hex[:6]}"), "yellow")


def test_repeats_inside_a_file_are_all_kept_and_rerun_adds_nothing(spark):
    table = _table(spark)
    batch = landing.stamp_batch(yellow(spark, [{}, {}]), "yellow")
    assert table.append(batch) == 2
    assert table.append(batch) == 0
    assert table.read().count() == 2


def test_row_in_two_months_keeps_first_file(spark):
    jan = yellow(spark, [{}], "yellow_tripdata_2019-01.csv")
    feb = yellow(spark, [{}], "yellow_tripdata_2019-02.csv")
    table = _table(spark)
    table.append(landing.backfill_rows(landing.stamp_batch(feb.unionByName(jan), "yellow")))
    got = table.read().collect()
    assert [r["filename"] for r in got] == ["yellow_tripdata_2019-01.csv"]


def test_backfill_equals_month_by_month_loads(spark, sf0001):
    from tripyard.sources.tables import read_table

    raw = read_table(spark, sf0001, "yellow_trips")
    stamped = landing.stamp_batch(raw, "yellow")
    once = _table(spark)
    once.append(landing.backfill_rows(stamped))
    stepwise = _table(spark)
    for (name,) in raw.select("filename").distinct().orderBy("filename").collect():
        stepwise.append(stamped.where(F.col("filename") == name))
    a = sorted(tuple(r) for r in once.read().collect())
    b = sorted(tuple(r) for r in stepwise.read().collect())
    assert a == b and len(a) > 0
    assert once.append(stamped) == 0


def test_rows_with_missing_pickup_go_to_the_dropoff_month(spark):
    table = _table(spark)
    rows = yellow(spark, [{"tpep_pickup_datetime": None}, {"tpep_pickup_datetime": None, "tpep_dropoff_datetime": None}])
    assert table.append(landing.stamp_batch(rows, "yellow")) == 2
    assert table.append(landing.stamp_batch(rows, "yellow")) == 0
    parts = sorted(os.listdir(table.path))
    assert "landing_month=2019-01" in parts and "landing_month=__HIVE_DEFAULT_PARTITION__" in parts


def test_merge_reads_only_batch_months(spark):
    table = _table(spark)
    table.append(landing.stamp_batch(yellow(spark, [{}]), "yellow"))
    later = landing.stamp_batch(yellow(spark, [{"tpep_pickup_datetime": ts("2019-03-05 10:00:00"),
                                               "tpep_dropoff_datetime": ts("2019-03-05 10:20:00")}]), "yellow")
    plan = table.new_rows(later)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(landing_month" in plan and "2019-03" in plan


def test_files_are_merged_with_one_shuffle_of_their_rows(spark):
    table = _table(spark)
    files = [yellow(spark, [{}, {}, {"fare_amount": fare}], f"yellow_tripdata_2019-0{n}.csv")
             for n, fare in ((2, 1.0), (1, 2.0), (3, 3.0))]
    stamped = landing.stamp_batch(files[0].unionByName(files[1]), "yellow")
    assert table.append(stamped, order=F.col("filename")) == 4
    more = landing.stamp_batch(files[0].unionByName(files[2]), "yellow").withColumn("landing_month", F.lit("2019-01"))
    merged = merge_files(table._read_all(), more, "landing_month", F.col("filename"))
    assert [(r["filename"], r["fare_amount"]) for r in merged.collect()] == [("yellow_tripdata_2019-03.csv", 3.0)]
    # Joins of large tables would shuffle the rows once more each.
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan.split("== Initial Plan ==")[0] and "Exchange hashpartitioning" not in plan
