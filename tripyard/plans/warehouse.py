"""Warehouse models: union, clean trips, dimensions, the trip fact and the revenue mart.

Each model is a ``DataFrame -> DataFrame`` function, so a whole build is one
logical plan that Catalyst optimizes end to end. From raw rows to the mart it
needs two shuffles: the deduplicating window and the mart's aggregate. The
lookups (7 payment types, 265 zones) are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import (
    duration_minutes,
    fill_default,
    money,
    month_of,
    surrogate_key,
    timestamp_text,
    vendor_name,
)
from tripyard.operators import join_left_default, join_zone_roles, keep_first, mean_as_double, union_all
from tripyard.schemas import CLEAN_COLUMNS, FACT_COLUMNS, MONEY_COLUMNS, UNIONED_COLUMNS

DEDUP_KEYS = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]
UNKNOWN_ZONE = "Unknown Zone"


def trips_unioned(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips in one table, tagged by service; duplicates kept.

    Yellow trips have no trip type or e-hail fee: they read 1 and 0.000. Green
    e-hail fees stay as staged, NULL included.
    """
    g = green.withColumn("service_type", F.lit("Green"))
    y = yellow.withColumns(
        {
            "trip_type": F.lit(1).cast("int"),
            "ehail_fee": money(F.lit(0)),
            "service_type": F.lit("Yellow"),
        }
    )
    return union_all(g.select(*UNIONED_COLUMNS), y.select(*UNIONED_COLUMNS))


def with_trip_id(unioned: DataFrame) -> DataFrame:
    """Add ``trip_id``, the surrogate key of vendor, pick-up time, pick-up zone and service."""
    key = surrogate_key(
        [F.col("vendor_id"), timestamp_text(F.col("pickup_datetime")), F.col("pickup_location_id"),
         F.col("service_type")]
    )
    return unioned.withColumn("trip_id", key)


def trips_clean(unioned: DataFrame, payment_types: DataFrame, by_time: bool = False, by_id: bool = False) -> DataFrame:
    """One trip per vendor, pick-up time, pick-up zone and service, with key and payment label.

    The kept trip has the earliest drop-off (NULL last); of several the one
    whose columns here are smallest, compared left to right. A NULL
    payment type becomes 0, and a code missing from the lookup reads 'Unknown'.

    With ``by_time`` the one shuffle that brings repeats together deals the trips by pick-up time, so that every task
    holds few months and a table partitioned by month can be written from the result without another shuffle. With
    ``by_id`` it deals them by ``trip_id``, so that a join on this key does not shuffle the clean trips again.
    """
    keys = DEDUP_KEYS
    if by_time:
        unioned = unioned.repartitionByRange("pickup_datetime", "pickup_location_id", "vendor_id", "service_type")
    elif by_id:
        unioned = with_trip_id(unioned).repartition("trip_id")
        keys = ["trip_id", *DEDUP_KEYS]
    rest = [c for c in UNIONED_COLUMNS if c not in DEDUP_KEYS and c != "dropoff_datetime"]
    shown = {"payment_type": F.coalesce("payment_type", F.lit(0))}
    order = [shown.get(c, F.col(c)).asc_nulls_last() for c in ["dropoff_datetime", *rest]]
    deduped = keep_first(unioned, keys, order)
    labelled = join_left_default(
        deduped if by_id else with_trip_id(deduped), payment_types, "payment_type", "payment_type", "description",
        "payment_type_description",
    )
    return labelled.select(*CLEAN_COLUMNS)


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: the lookup with ``locationid`` renamed ``location_id``."""
    return zones.select(
        F.col("locationid").cast("int").alias("location_id"), "borough", "zone", "service_zone"
    )


def fact_trips(clean: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Every clean trip with both zones' borough and name and its duration in minutes."""
    joined = join_zone_roles(
        clean, zones_dim, {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"}, how="left"
    )
    out = joined.withColumn(
        "trip_duration_minutes", duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    )
    return out.select(*FACT_COLUMNS)


def dim_vendors(fact: DataFrame) -> DataFrame:
    """The distinct vendors of the fact with their names."""
    return fact.select("vendor_id").distinct().withColumn("vendor_name", vendor_name(F.col("vendor_id")))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Money sums, trip count and means per pick-up zone name, calendar month and service.

    Grouping is on the coalesced zone name, so a NULL zone and a zone really
    called 'Unknown Zone' form one group, and zones sharing a name merge.
    """
    sums = [F.sum(c).alias(f"revenue_monthly_{'fare' if c == 'fare_amount' else c}") for c in MONEY_COLUMNS]
    return fact.groupBy(
        fill_default(F.col("pickup_zone"), UNKNOWN_ZONE).alias("pickup_zone"),
        month_of(F.col("pickup_datetime")).alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *sums,
        F.count("trip_id").alias("total_monthly_trips"),
        mean_as_double(F.col("passenger_count")).alias("avg_monthly_passenger_count"),
        mean_as_double(F.col("trip_distance")).alias("avg_monthly_trip_distance"),
    )
