"""Schemas of the raw feeds, the landing tables and the warehouse tables.

The raw column orders are the orders of the delivered CSV files; the landing
tables put ``unique_row_id`` and ``filename`` in front. The fact schema is the
declared contract that ``write_with_contract`` enforces before writing.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,3)": T.DecimalType(18, 3),
    "decimal(28,3)": T.DecimalType(28, 3),
}


def _ddl(text: str) -> T.StructType:
    """Parse ``name type, ...`` with the handful of types these tables use."""
    fields = []
    for name, typ in re.findall(r"(\w+) ([a-z_]+(?:\(\d+,\d+\))?)", text):
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


# Yellow trips as delivered: 18 columns in file order.
YELLOW_RAW = _ddl(
    "VendorID string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,"
    " passenger_count int, trip_distance double, RatecodeID string, store_and_fwd_flag string,"
    " PULocationID string, DOLocationID string, payment_type int, fare_amount double, extra double,"
    " mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,"
    " total_amount double, congestion_surcharge double"
)

# Green trips as delivered: 20 columns in file order.
GREEN_RAW = _ddl(
    "VendorID string, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz,"
    " store_and_fwd_flag string, RatecodeID string, PULocationID string, DOLocationID string,"
    " passenger_count int, trip_distance double, fare_amount double, extra double, mta_tax double,"
    " tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double,"
    " total_amount double, payment_type int, trip_type int, congestion_surcharge double"
)

FHV_RAW = _ddl(
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz,"
    " PUlocationID int, DOlocationID int, SR_Flag int, Affiliated_base_number string"
)

RAW_BY_SERVICE = {"yellow": YELLOW_RAW, "green": GREEN_RAW}

# Pick-up and drop-off columns of each raw feed.
TIME_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}


def landing_schema(service: str) -> T.StructType:
    """Landing table: fingerprint, file name, then the raw columns."""
    front = [T.StructField("unique_row_id", T.StringType()), T.StructField("filename", T.StringType())]
    return T.StructType(front + list(RAW_BY_SERVICE[service].fields))


def landing_columns(service: str) -> list[str]:
    """Column names of the landing table of a service."""
    return landing_schema(service).fieldNames()


MONEY = T.DecimalType(18, 3)

# The declared 27-column contract of the trip fact.
FACT_CONTRACT = _ddl(
    "trip_id string, vendor_id int, service_type string, rate_code_id int,"
    " pickup_location_id int, pickup_borough string, pickup_zone string,"
    " dropoff_location_id int, dropoff_borough string, dropoff_zone string,"
    " pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, store_and_fwd_flag string,"
    " passenger_count int, trip_distance decimal(18,3), trip_type int, trip_duration_minutes bigint,"
    " fare_amount decimal(18,3), extra decimal(18,3), mta_tax decimal(18,3), tip_amount decimal(18,3),"
    " tolls_amount decimal(18,3), ehail_fee decimal(18,3), improvement_surcharge decimal(18,3),"
    " total_amount decimal(18,3), payment_type int, payment_type_description string"
)

STAGED_GREEN_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type",
]
STAGED_YELLOW_COLUMNS = [c for c in STAGED_GREEN_COLUMNS if c not in ("trip_type", "ehail_fee")]
UNIONED_COLUMNS = STAGED_GREEN_COLUMNS + ["service_type"]
CLEAN_COLUMNS = [
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
    "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]
FACT_COLUMNS = FACT_CONTRACT.fieldNames()

MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount",
]
