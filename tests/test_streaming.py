"""Streaming ingest restarts from its checkpoint and equals the batch load (files made up for the tests)."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from rows import ts, yellow
from tripyard.plans import landing
from tripyard.session import run_dir
from tripyard.streaming import start_csv_ingest, start_parquet_ingest

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
          "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
          "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")


def _line(pu: int, month: int) -> str:
    return f"1,2019-{month:02d}-01 10:00:00,2019-{month:02d}-01 10:10:00,1,1.5,1,N,{pu},75,1,10,0.5,0.5,2,0,0.3,13.3,2.5"


def _write(folder, rel, lines):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wb") as f:
        f.write(("\n".join(lines) + "\n").encode())


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_csv_stream_restarts_without_rereading(spark):
    out = _local(run_dir(spark, "stream"))
    incoming, ckpt = f"{out}/incoming", f"{out}/checkpoint"
    table = landing.LandingTable(spark, f"{out}/landing", "yellow")
    _write(incoming, "a/yellow_tripdata_2019-01.csv.gz", [HEADER, _line(1, 1), _line(1, 1), _line(2, 1)])
    start_csv_ingest(spark, incoming, "yellow", table, ckpt).awaitTermination()
    assert table.read().count() == 3
    _write(incoming, "b/yellow_tripdata_2019-02.csv.gz", [HEADER, _line(1, 1), _line(3, 2)])
    _write(incoming, "c/yellow_tripdata_2019-03.csv.gz", [HEADER, "junk"])
    start_csv_ingest(spark, incoming, "yellow", table, ckpt).awaitTermination()
    got = table.read()
    assert got.count() == 4
    assert got.where(F.col("filename") == "yellow_tripdata_2019-02.csv").count() == 1
    start_csv_ingest(spark, incoming, "yellow", table, ckpt).awaitTermination()
    assert table.read().count() == 4


def test_parquet_stream_equals_backfill(spark):
    out = _local(run_dir(spark, "pstream"))
    incoming, ckpt = f"{out}/incoming", f"{out}/checkpoint"
    jan = yellow(spark, [{}, {}, {"PULocationID": "3"}], "yellow_tripdata_2019-01.csv")
    feb = yellow(spark, [{}, {"tpep_pickup_datetime": ts("2019-02-01 10:00:00")}], "yellow_tripdata_2019-02.csv")
    table = landing.LandingTable(spark, f"{out}/landing", "yellow")
    for name, df in (("jan", jan), ("feb", feb)):
        df.coalesce(1).write.parquet(f"{incoming}/{name}")
        start_parquet_ingest(spark, incoming, "yellow", table, ckpt).awaitTermination()
    once = landing.LandingTable(spark, f"{out}/once", "yellow")
    once.append(landing.backfill_rows(landing.stamp_batch(jan.unionByName(feb), "yellow")))
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(map(tuple, once.read().collect()), key=str)
    assert table.read().count() == 4
