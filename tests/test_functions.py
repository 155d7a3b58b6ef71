"""Column functions: fingerprints, surrogate keys, casts, durations and labels."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tripyard.functions import (
    duration_minutes,
    lenient_int,
    money,
    plain_number_text,
    strict_int,
    surrogate_key,
    timestamp_text,
    vendor_name,
)
from tripyard.plans import landing

from rows import yellow


@pytest.mark.parametrize(
    "value,text",
    [(10.0, "10"), (0.0, "0"), (1.5, "1.5"), (1e7, "10000000"), (5e-4, "0.0005"), (-2.5, "-2.5"),
     (1.23456789e10, "12345678900"), (-1e-5, "-0.00001"), (123456.7, "123456.7"), (99.99, "99.99"),
     (1e21, "1000000000000000000000"), (None, None)],
)
def test_plain_number_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(plain_number_text(F.col("x"))).first()[0] == text


def test_fingerprint_has_no_separator_and_plain_numbers(spark):
    df = yellow(spark, [
        {"PULocationID": "1", "DOLocationID": "23"},
        {"PULocationID": "12", "DOLocationID": "3"},
    ])
    fps = [r[0] for r in landing.stamp_batch(df, "yellow").select("unique_row_id").collect()]
    assert fps[0] == fps[1]
    text = "1" + "2019-01-15 10:00:00" + "2019-01-15 10:10:00" + "1" + "23" + "10" + "1.5"
    assert fps[0] == hashlib.md5(text.encode()).hexdigest()


def test_fingerprint_null_as_empty(spark):
    df = yellow(spark, [{"VendorID": None, "fare_amount": None}])
    fp = landing.stamp_batch(df, "yellow").first()["unique_row_id"]
    text = "" + "2019-01-15 10:00:00" + "2019-01-15 10:10:00" + "74" + "75" + "" + "1.5"
    assert fp == hashlib.md5(text.encode()).hexdigest()


def test_surrogate_key_documented_value(spark):
    df = spark.sql("select 1 v, timestamp_ntz'2019-01-15 10:00:59' p, 74 l, 'Green' s")
    key = df.select(surrogate_key([F.col("v"), timestamp_text(F.col("p")), F.col("l"), F.col("s")])).first()[0]
    assert key == "4e9a0d54f0215ca388c8ebde5fde8ab4"


def test_surrogate_key_null_sentinel(spark):
    df = spark.sql("select cast(null as int) v, 'Green' s")
    key = df.select(surrogate_key([F.col("v"), F.col("s")])).first()[0]
    assert key == hashlib.md5(b"_dbt_utils_surrogate_key_null_-Green").hexdigest()


def test_duration_counts_minute_boundaries(spark):
    df = spark.sql(
        "select timestamp_ntz'2019-01-15 10:00:59' a, timestamp_ntz'2019-01-15 10:01:01' b, "
        "timestamp_ntz'2020-03-08 02:30:00' c, timestamp_ntz'2020-03-08 03:10:00' d, "
        "timestamp_ntz'1969-12-31 23:59:59' e, timestamp_ntz'1970-01-01 00:00:01' f"
    )
    row = df.select(
        duration_minutes(F.col("a"), F.col("b")), duration_minutes(F.col("b"), F.col("a")),
        duration_minutes(F.col("c"), F.col("d")), duration_minutes(F.col("e"), F.col("f")),
        duration_minutes(F.col("a"), F.lit(None).cast("timestamp_ntz")),
    ).first()
    assert tuple(row) == (1, -1, 40, 1, None)


def test_duration_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("select timestamp_ntz'2020-03-08 02:30:00' c, timestamp_ntz'2020-03-08 03:10:00' d")
        assert df.select(duration_minutes(F.col("c"), F.col("d"))).first()[0] == 40
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_money_keeps_cents(spark):
    assert str(spark.range(1).select(money(F.lit(1.55))).first()[0]) == "1.550"


def test_lenient_int(spark):
    texts = ["1", " 1", "-2", "+3", "1.0", "", "x", "N/A", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_int(F.col("t"))).collect()]
    assert got == [1, 1, -2, 3, None, None, None, None, None]


def test_strict_int_fails_on_text(spark):
    df = spark.createDataFrame([("x",)], "t string")
    with pytest.raises(Exception, match="cannot cast"):
        df.select(strict_int(F.col("t"), "RatecodeID")).collect()


def test_vendor_names(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (5,), (None,)], "v int")
    got = [r[0] for r in df.select(vendor_name(F.col("v"))).collect()]
    assert got == ["Creative Mobile Technologies", "VeriFone Inc.", "Unknown/Other", None, None]
