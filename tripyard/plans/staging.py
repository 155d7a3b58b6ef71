"""Staging models: rename, type and lightly clean each raw feed.

Green trips use lenient casts for the rate code, trip type and payment type,
whose delivered text is sometimes not a number; every other id is cast
strictly, so a malformed value stops the job instead of loading as NULL.
Money and distances become ``decimal(18,3)``. Rows without a vendor (or, for
for-hire trips, without a dispatching base) are dropped. A development window
on the pick-up time is an option, off by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import lenient_int, money, strict_int
from tripyard.operators import dev_window, filter_not_null
from tripyard.schemas import STAGED_GREEN_COLUMNS, STAGED_YELLOW_COLUMNS


def _money_columns(names: list[str]) -> dict[str, F.Column]:
    return {n: money(F.col(n)) for n in names}


def stage_green(raw: DataFrame, window: tuple | None = None) -> DataFrame:
    """19 typed columns of the green feed; rows without a vendor dropped."""
    rows = dev_window(filter_not_null(raw, "VendorID"), "lpep_pickup_datetime", window)
    cols = {
        "vendor_id": strict_int(F.col("VendorID"), "VendorID"),
        "rate_code_id": lenient_int(F.col("RatecodeID")),
        "pickup_location_id": strict_int(F.col("PULocationID"), "PULocationID"),
        "dropoff_location_id": strict_int(F.col("DOLocationID"), "DOLocationID"),
        "pickup_datetime": F.col("lpep_pickup_datetime"),
        "dropoff_datetime": F.col("lpep_dropoff_datetime"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "passenger_count": strict_int(F.col("passenger_count"), "passenger_count"),
        "trip_distance": money(F.col("trip_distance")),
        "trip_type": lenient_int(F.col("trip_type")),
        **_money_columns(
            ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
             "improvement_surcharge", "total_amount"]
        ),
        "payment_type": lenient_int(F.col("payment_type")),
    }
    return rows.select(*[cols[c].alias(c) for c in STAGED_GREEN_COLUMNS])


def stage_yellow(raw: DataFrame, window: tuple | None = None) -> DataFrame:
    """17 strictly typed columns of the yellow feed; rows without a vendor dropped."""
    rows = dev_window(filter_not_null(raw, "VendorID"), "tpep_pickup_datetime", window)
    cols = {
        "vendor_id": strict_int(F.col("VendorID"), "VendorID"),
        "rate_code_id": strict_int(F.col("RatecodeID"), "RatecodeID"),
        "pickup_location_id": strict_int(F.col("PULocationID"), "PULocationID"),
        "dropoff_location_id": strict_int(F.col("DOLocationID"), "DOLocationID"),
        "pickup_datetime": F.col("tpep_pickup_datetime"),
        "dropoff_datetime": F.col("tpep_dropoff_datetime"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "passenger_count": strict_int(F.col("passenger_count"), "passenger_count"),
        "trip_distance": money(F.col("trip_distance")),
        **_money_columns(
            ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
             "improvement_surcharge", "total_amount"]
        ),
        "payment_type": strict_int(F.col("payment_type"), "payment_type"),
    }
    return rows.select(*[cols[c].alias(c) for c in STAGED_YELLOW_COLUMNS])


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips renamed only; rows without a dispatching base dropped, values unchanged."""
    return filter_not_null(raw, "dispatching_base_num").select(
        F.col("dispatching_base_num"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("PUlocationID").alias("pickup_location_id"),
        F.col("DOlocationID").alias("dropoff_location_id"),
        F.col("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )
