"""Delivered CSV files: parsing, validation, line numbers and whole-file loads.

The CSV lines are made up for the tests.
"""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripyard.plans import jobs, landing
from tripyard.session import run_dir
from tripyard.sources import csvfiles, delivered

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
          "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
          "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")
GOOD = "1,2019-05-01 10:00:00,2019-05-01 10:10:00,1,1.5,1,N,74,75,1,10,0.5,0.5,2,0,0.3,13.3,2.5"


def _lines(spark, files: dict[str, list[str]]):
    rows = [(p, i + 1, line) for p, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_quoted_empty_is_text_only(spark):
    ok = GOOD.replace(",N,", ',"",')
    bad = GOOD.replace(",1,1.5,", ',"",1.5,', 1)
    lines = _lines(spark, {"d/yellow_tripdata_2019-05.csv": [HEADER, ok], "e/yellow_tripdata_2019-05.csv": [HEADER, bad]})
    report = {r["path"]: (r["valid"], r["first_bad_line"]) for r in delivered.validate_files(lines).collect()}
    assert report == {"d/yellow_tripdata_2019-05.csv": (True, None), "e/yellow_tripdata_2019-05.csv": (False, 2)}
    row = delivered.parse_lines(lines, "yellow").where("line_no = 2 and path like 'd/%'").first()
    assert row["store_and_fwd_flag"] == "" and row["passenger_count"] == 1


def test_unquoted_empty_is_null_and_quotes_are_removed(spark):
    line = '"2",2019-05-01 10:00:00,,,1.5,,N,74,75,1,10,0.5,0.5,2,0,0.3,13.3,'
    row = delivered.parse_lines(_lines(spark, {"yellow_tripdata_2019-05.csv": [HEADER, line]}), "yellow") \
        .where("line_no = 2").first()
    assert not row["bad"] and row["VendorID"] == "2"
    assert row["tpep_dropoff_datetime"] is None and row["passenger_count"] is None and row["RatecodeID"] is None


@pytest.mark.parametrize(
    "line",
    [GOOD.replace(",1,1.5,", ",bad,1.5,", 1), GOOD.rsplit(",", 3)[0], GOOD + ",1", GOOD.replace("2019-05-01 10:00:00", "2019-13-01 10:00:00", 1),
     GOOD.replace(",1,1.5,", ",1.0,1.5,", 1), GOOD.replace("10,0.5", "ten,0.5", 1)],
)
def test_bad_lines(spark, line):
    lines = _lines(spark, {"yellow_tripdata_2019-05.csv": [HEADER, GOOD, line]})
    report = delivered.validate_files(lines).first()
    assert (report["valid"], report["first_bad_line"], report["lines"]) == (False, 3, 3)


def test_default_file_is_the_first_that_may_load(spark):
    bad = GOOD.replace(",1,1.5,", ",bad,1.5,", 1)
    files = {f"{folder}/yellow_tripdata_2019-05.csv": [HEADER, line] for folder, line in (("a", bad), ("b", GOOD), ("c", GOOD))}
    root = tempfile.mkdtemp(prefix="delivered-")
    _lines(spark, files).write.parquet(f"{root}/trip_csv_lines.parquet")
    assert [r["VendorID"] for r in jobs.monthly_file_ingest(spark, root).collect()] == ["1"]
    with pytest.raises(delivered.InvalidFile):
        jobs.monthly_file_ingest(spark, root, path="a/yellow_tripdata_2019-05.csv")
    only_bad = _lines(spark, {"a/yellow_tripdata_2019-05.csv": [HEADER, bad]})
    assert jobs.first_loadable_path(only_bad, "yellow") == "a/yellow_tripdata_2019-05.csv"


def test_invalid_file_loads_nothing(spark):
    lines = _lines(spark, {"d/yellow_tripdata_2019-05.csv": [HEADER, GOOD, GOOD.replace(",1,1.5,", ",bad,1.5,", 1)]})
    table = landing.LandingTable(spark, run_dir(spark, "csv-bad"), "yellow")
    with pytest.raises(delivered.InvalidFile):
        landing.ingest_delivered(spark, lines, "yellow", table)
    assert table.read().count() == 0


def test_file_ingest_twice_adds_nothing(spark):
    lines = _lines(spark, {"d/yellow_tripdata_2019-05.csv": [HEADER, GOOD, GOOD, GOOD.replace("74", "12")]})
    table = landing.LandingTable(spark, run_dir(spark, "csv-twice"), "yellow")
    landing.ingest_delivered(spark, lines, "yellow", table)
    landing.ingest_delivered(spark, lines, "yellow", table)
    got = table.read().collect()
    assert len(got) == 3 and {r["filename"] for r in got} == {"yellow_tripdata_2019-05.csv"}


def test_redelivered_file_adds_nothing_in_backfill(spark):
    files = {"a/yellow_tripdata_2019-05.csv": [HEADER, GOOD], "ar/yellow_tripdata_2019-05.csv": [HEADER, GOOD],
             "b/yellow_tripdata_2019-04.csv": [HEADER, GOOD.replace("74", "12")]}
    table = landing.LandingTable(spark, run_dir(spark, "csv-multi"), "yellow")
    landing.ingest_delivered(spark, _lines(spark, files), "yellow", table, fail_on_invalid=False)
    assert table.read().count() == 2


def _write(root, rel, lines, compress):
    path = os.path.join(root, rel + (".gz" if compress else ""))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    opener = gzip.open if compress else open
    with opener(path, "wb") as f:
        for line in lines:
            f.write(line.encode() + b"\n")


def test_line_numbers_from_split_files(spark):
    root = tempfile.mkdtemp(prefix="tripyard-lines-")
    big = [HEADER] + [GOOD.replace("74", str(i % 200)) for i in range(20000)]
    _write(root, "d1/yellow_tripdata_2019-05.csv", big, compress=False)
    _write(root, "d2/yellow_tripdata_2019-05.csv", big[:50], compress=True)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
        lines = delivered.read_delivered_lines(spark, root)
        got = {(r["path"], r["line_no"]): r["line"] for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {("d1/yellow_tripdata_2019-05.csv", i + 1): line for i, line in enumerate(big)}
    expected.update({("d2/yellow_tripdata_2019-05.csv", i + 1): line for i, line in enumerate(big[:50])})
    assert got == expected
    sizes = {r["path"]: (r["bytes"], r["lines"]) for r in csvfiles.uncompressed_sizes(lines).collect()}
    assert sizes["d1/yellow_tripdata_2019-05.csv"] == (sum(len(x) + 1 for x in big), len(big))


def test_typed_read_fails_on_any_bad_line(spark):
    root = tempfile.mkdtemp(prefix="tripyard-typed-")
    _write(root, "d1/yellow_tripdata_2019-05.csv", [HEADER, GOOD], compress=True)
    _write(root, "d2/yellow_tripdata_2019-05.csv", [HEADER, GOOD, GOOD], compress=False)
    _write(root, "d2/yellow_tripdata_2019-06.csv", [HEADER, "junk"], compress=False)
    rows = csvfiles.scan_csv_typed(spark, root, "yellow", 2019, 5)
    assert rows.count() == 3 and rows.columns[0] == "VendorID"
    with pytest.raises(delivered.InvalidFile):
        csvfiles.scan_csv_typed(spark, root, "yellow", 2019, 6)


def test_validation_matches_table(spark, sf001):
    from tripyard.sources.tables import read_table

    report = delivered.validate_files(read_table(spark, sf001, "trip_csv_lines"))
    assert report.where(F.col("valid")).count() >= 1
    assert report.where(~F.col("valid") & F.col("first_bad_line").isNull()).count() == 0


def test_ingest_month_from_files_twice(spark):
    root = tempfile.mkdtemp(prefix="tripyard-month-")
    _write(root, "d1/yellow_tripdata_2019-05.csv", [HEADER, GOOD, GOOD], compress=True)
    _write(root, "d2/yellow_tripdata_2019-05.csv", [HEADER, GOOD.replace("74", "12")], compress=False)
    _write(root, "d2/yellow_tripdata_2019-06.csv", [HEADER, GOOD.replace("74", "13")], compress=False)
    table = landing.LandingTable(spark, run_dir(spark, "month"), "yellow")
    for _ in range(2):
        report = landing.ingest_month(spark, root, "yellow", 2019, 5, table)
        assert report.count() == 2
    got = table.read()
    assert got.count() == 3 and {r[0] for r in got.select("filename").distinct().collect()} == {"yellow_tripdata_2019-05.csv"}
