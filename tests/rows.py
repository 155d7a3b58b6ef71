"""Small hand-made raw trip rows for edge-case tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripyard.schemas import FHV_RAW, GREEN_RAW, YELLOW_RAW
from pyspark.sql import types as T


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


YELLOW_DEFAULTS = dict(
    VendorID="1", tpep_pickup_datetime=ts("2019-01-15 10:00:00"), tpep_dropoff_datetime=ts("2019-01-15 10:10:00"),
    passenger_count=1, trip_distance=1.5, RatecodeID="1", store_and_fwd_flag="N", PULocationID="74",
    DOLocationID="75", payment_type=1, fare_amount=10.0, extra=0.5, mta_tax=0.5, tip_amount=2.0,
    tolls_amount=0.0, improvement_surcharge=0.3, total_amount=13.3, congestion_surcharge=None,
)
GREEN_DEFAULTS = dict(
    VendorID="2", lpep_pickup_datetime=ts("2019-01-15 10:00:00"), lpep_dropoff_datetime=ts("2019-01-15 10:10:00"),
    store_and_fwd_flag="N", RatecodeID="1", PULocationID="74", DOLocationID="75", passenger_count=1,
    trip_distance=1.5, fare_amount=10.0, extra=0.5, mta_tax=0.5, tip_amount=2.0, tolls_amount=0.0,
    ehail_fee=None, improvement_surcharge=0.3, total_amount=13.3, payment_type=1, trip_type=1,
    congestion_surcharge=None,
)


def _frame(spark: SparkSession, schema: T.StructType, defaults: dict, rows: list[dict], filename: str | None):
    fields = list(schema.fields)
    if filename is not None:
        fields = [T.StructField("filename", T.StringType())] + fields
    full = T.StructType(fields)
    data = []
    for r in rows:
        values = dict(defaults, **r)
        if filename is not None:
            values.setdefault("filename", filename)
        data.append(tuple(values.get(f.name) for f in full.fields))
    return spark.createDataFrame(data, full)


def yellow(spark: SparkSession, rows: list[dict], filename: str | None = "yellow_tripdata_2019-01.csv") -> DataFrame:
    return _frame(spark, YELLOW_RAW, YELLOW_DEFAULTS, rows, filename)


def green(spark: SparkSession, rows: list[dict], filename: str | None = "green_tripdata_2019-01.csv") -> DataFrame:
    return _frame(spark, GREEN_RAW, GREEN_DEFAULTS, rows, filename)


def fhv(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FHV_RAW)


def zones(spark: SparkSession) -> DataFrame:
    """Ids 1 to 265 named 'Zone <id>', 57 named as 56, 104 and 105 as 103, 264 'NV', 265 'NA'."""
    names = {57: "Zone 56", 104: "Zone 103", 105: "Zone 103", 264: "NV", 265: "NA"}
    rows = [(i, "Unknown" if i >= 264 else "Borough", names.get(i, f"Zone {i}"), "N/A" if i >= 264 else "Boro Zone")
            for i in range(1, 266)]
    return spark.createDataFrame(rows, "locationid int, borough string, zone string, service_zone string")


def payment_types(spark: SparkSession) -> DataFrame:
    rows = [(0, "Unknown"), (1, "Credit card"), (2, "Cash"), (3, "No charge"), (4, "Dispute"), (5, "Unknown"),
            (6, "Voided trip")]
    return spark.createDataFrame(rows, "payment_type int, description string")
