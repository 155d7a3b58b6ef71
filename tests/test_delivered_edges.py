"""Rows and files at the edges: missing times, line ends, long fields, negative zeros."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from compare import normalize
from test_delivered_csv import HEADER
from tripyard.contracts import ContractViolation
from tripyard.functions import plain_number_text
from tripyard.functions.casts import lenient_int
from tripyard.plans import analyses, build, incremental, jobs, landing, marts
from tripyard.session import run_dir
from tripyard.sources.delivered import read_delivered_lines, split_fields
from tripyard.streaming import start_csv_ingest


def test_upsert_keeps_new_rows_without_a_pickup_time(spark, sf0001):
    fact = jobs.fact_trips(spark, sf0001).where("pickup_datetime is not null").limit(2).checkpoint()
    path = run_dir(spark, "edge-fact")
    build.write_fact(fact, path)
    new = fact.limit(1).withColumn("trip_id", F.lit("made-up-id")).withColumn(
        "pickup_datetime", F.lit(None).cast(fact.schema["pickup_datetime"].dataType)
    )
    merged = incremental.upsert_fact(spark, path, fact.limit(1).union(new.select(fact.columns)))
    assert merged.count() == 3
    assert merged.where("trip_id = 'made-up-id' and pickup_datetime is null").count() == 1


def test_long_quoted_field_is_one_field(spark):
    # A made-up line with one very long quoted field.
    line = 'a,"' + 'x,""' * 50_000 + '",b'
    fields = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line")).alias("f")).first()["f"]
    assert len(fields) == 3 and len(fields[1]) == 200_002 and fields[2] == "b"


def test_only_line_feeds_end_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"one,x\r\ntw\ro,y\r\n")
    lines = read_delivered_lines(spark, str(tmp_path)).orderBy("line_no")
    rows = lines.select("line", split_fields(F.col("line")).alias("f")).collect()
    assert [len(r["line"]) + 1 for r in rows] == [7, 8]
    assert [list(r["f"]) for r in rows] == [["one", "x"], ["tw\ro", "y"]]


def test_negative_zero_fares_count(spark, tmp_path):
    path = str(tmp_path / "fares")
    spark.createDataFrame([(-0.0,), (-0.0,)], "fare_amount double").coalesce(1).write.parquet(path)
    assert analyses.zero_fare_trips(spark.read.parquet(path)).first()["n"] == 2


def test_whole_numbers_are_trimmed_of_any_white_space(spark):
    df = spark.createDataFrame([("\t2",), (" 3\n",), ("1.0",), (None,)], "v string")
    assert [r[0] for r in df.select(lenient_int(F.col("v"))).collect()] == [2, 3, None, None]


def test_trips_without_pickup_time_have_a_null_month(spark):
    rows = spark.createDataFrame(
        [(None, "B00001", 1), (None, "b00001 ", None)],
        "pickup_datetime timestamp_ntz, dispatching_base_num string, sr_flag int",
    )
    assert [tuple(r) for r in marts.fhv_monthly_base_trips(rows).collect()] == [(None, "B00001", 2, 1)]


def test_upsert_refuses_other_columns(spark, sf0001):
    fact = jobs.fact_trips(spark, sf0001).limit(1)
    for wrong in (fact.withColumn("extra", F.lit(1)), fact.withColumn("trip_distance", F.lit("far"))):
        with pytest.raises(ContractViolation):
            incremental.upsert_fact(spark, run_dir(spark, "edge-none"), wrong)


def test_files_with_either_line_end_load_alike(spark, tmp_path):
    # Made-up trips; the last field of a line is text, a number or empty.
    trips = [f"{i},2019-05-01 10:00:{i:02d},2019-05-01 10:10:00,1,1.5,1,N,74,75,1,10,0.5,0.5,2,0,0.3,13.3,{last}"
             for i, last in enumerate(["2.5", "", '"2.5"'])]
    loaded = []
    for end in ("\n", "\r\n"):
        for mode in ("batch", "stream"):
            folder = tmp_path / f"{mode}{len(end)}"
            folder.mkdir()
            (folder / "yellow_tripdata_2019-05.csv").write_bytes(end.join([HEADER, *trips, ""]).encode())
            table = landing.LandingTable(spark, run_dir(spark, "line-ends"), "yellow")
            if mode == "batch":
                landing.ingest_month(spark, str(folder), "yellow", 2019, 5, table)
            else:
                start_csv_ingest(spark, str(folder), "yellow", table, run_dir(spark, "line-ends-log")).awaitTermination()
            loaded.append(normalize(table.read().collect()))
    assert len(loaded[0]) == 3 and all(rows == loaded[0] for rows in loaded)


def test_huge_numbers_have_their_shortest_text(spark):
    texts = {2e23: "2" + "0" * 23, -1e23: "-1" + "0" * 23, 1.2345678901234567e22: "12345678901234568000000", 5e-4: "0.0005"}
    df = spark.createDataFrame([(v,) for v in texts], "v double").select("v", plain_number_text(F.col("v")))
    assert {r[0]: r[1] for r in df.collect()} == texts


def test_a_green_file_loads_in_compiled_code(spark):
    # A made-up file. Without the fallback, a query whose compiled code is too long fails.
    line = "2,2019-01-05 10:00:00,2019-01-05 10:20:00,N,1,74,75,1,2.5,10000000,0,0.5,0,0,,0.3,12.3,1,1,0"
    lines = spark.createDataFrame([("a/green_tripdata_2019-01.csv", i, line) for i in (1, 2)], "path string, line_no int, line string")
    table = landing.LandingTable(spark, run_dir(spark, "green-compiled"), "green")
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        landing.ingest_delivered(spark, lines, "green", table)
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
    key = hashlib.md5(b"22019-01-05 10:00:002019-01-05 10:20:007475100000002.5").hexdigest()
    assert [r["unique_row_id"] for r in table.read().collect()] == [key]
