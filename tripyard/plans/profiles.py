"""Profiles of the trips: how long they take, where and when they start, and what is wrong with the raw rows.

* ``zone_travel_times``: exact median and 90th percentile of the minutes between two zones.
* ``zone_demand_profile``: mean pick-ups per zone, weekday and hour, hours without a pick-up included.
* ``trips_data_quality``: what cleaning removes from the raw trips and why, and how many have faulty values.

Each counts before it shuffles: trips are first added up per minute, hour or distinct row within their tasks, so a busy
pair of zones or a row that occurs very often does not pile up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions import duration_minutes, money, month_of
from tripyard.operators import checked_broadcast, filter_time_range, join_zone_roles, union_all
from tripyard.plans.warehouse import DEDUP_KEYS
from tripyard.schemas import TIME_COLUMNS

FHV = "FHV"


def zone_travel_times(clean: DataFrame, staged_fhv: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Trips, median and 90th percentile of their minutes per pick-up zone, drop-off zone and service.

    Trips count if they end after they start and both zones are known; zones that share a name are one. Percentiles are
    exact, interpolated between neighbours. They are taken from the number of trips per minute value, so a group is as
    large as its trips differ in length, however many there are.
    """
    columns = ["service_type", "pickup_location_id", "dropoff_location_id", "pickup_datetime", "dropoff_datetime"]
    trips = union_all(clean.select(*columns), staged_fhv.withColumn("service_type", F.lit(FHV)).select(*columns))
    forward = trips.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    minutes = duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime")).alias("minutes")
    per_ids = forward.groupBy("pickup_location_id", "dropoff_location_id", "service_type", minutes).agg(
        F.count(F.lit(1)).alias("n")
    )
    roles = {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"}
    named = join_zone_roles(per_ids, zones_dim, roles, how="inner", fields=("zone",))

    def percentile(share: float) -> Column:
        return F.percentile("minutes", F.lit(share), F.col("n"))

    return named.groupBy("pickup_zone", "dropoff_zone", "service_type").agg(
        F.sum("n").alias("trips"), percentile(0.5).alias("median_minutes"), percentile(0.9).alias("p90_minutes")
    )


def dates_per_weekday(start: dt.date, end: dt.date) -> list[int]:
    """How many dates from ``start`` up to but excluding ``end`` fall on each weekday, Monday first."""
    days = (end - start).days
    return [(days + 6 - (weekday - start.weekday()) % 7) // 7 for weekday in range(7)]


def zone_demand_profile(clean: DataFrame, staged_fhv: DataFrame, zones_dim: DataFrame, start: dt.date,
                        end: dt.date) -> DataFrame:
    """Pick-ups per zone, weekday (1 is Monday) and hour from ``start`` up to but excluding ``end``.

    Every zone has a row for each hour of the week. ``avg_pickups`` is the mean over all dates of the period that fall
    on the weekday, dates without trips included. Zones that share a name stay apart.
    """
    columns = ["service_type", "pickup_location_id", "pickup_datetime"]
    trips = union_all(clean.select(*columns), staged_fhv.withColumn("service_type", F.lit(FHV)).select(*columns))
    services = {"green_trips": "Green", "yellow_trips": "Yellow", "fhv_trips": FHV}
    counts = filter_time_range(trips, "pickup_datetime", start, end).groupBy(
        F.col("pickup_location_id").alias("location_id"), (F.weekday("pickup_datetime") + 1).alias("weekday"),
        F.hour("pickup_datetime").alias("hour"),
    ).agg(*[F.count_if(F.col("service_type") == service).alias(name) for name, service in services.items()])
    hours = zones_dim.select("location_id", "zone", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    dates = F.get(F.lit(dates_per_weekday(start, end)), F.col("weekday") - 1)
    full = hours.join(counts, ["location_id", "weekday", "hour"], "left").fillna(0, list(services))
    total = F.col("green_trips") + F.col("yellow_trips") + F.col("fhv_trips")
    return full.select(
        "location_id", "zone", "weekday", "hour", *services,
        # A period without that weekday has no mean, and no trips either.
        F.when(dates > 0, total / dates).otherwise(0.0).cast("double").alias("avg_pickups"),
    )


def _raw_trips(raw: DataFrame, service: str, label: str) -> DataFrame:
    """The columns of a raw feed that tell faults, under common names."""
    pickup, dropoff = TIME_COLUMNS[service]
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge"]
    parts += ["ehail_fee"] if "ehail_fee" in raw.columns else []
    charged = sum((F.coalesce(money(F.col(part)), money(F.lit(0))) for part in parts[1:]),
                  F.coalesce(money(F.col(parts[0])), money(F.lit(0))))
    return raw.select(
        F.lit(label).alias("service_type"), month_of(F.col(pickup)).alias("pickup_month"),
        F.col("VendorID").isNull().alias("no_vendor"), (F.col(dropoff) <= F.col(pickup)).alias("not_after_pickup"),
        (F.col("trip_distance") == 0).alias("zero_distance"), (F.col("total_amount") < 0).alias("negative_total"),
        F.col("PULocationID").try_cast("int").alias("pickup_id"), F.col("DOLocationID").try_cast("int").alias("dropoff_id"),
        (money(F.col("total_amount")) != charged).alias("total_mismatch"),
    )


def removed_by_cleaning(unioned: DataFrame) -> DataFrame:
    """Exact repeats, key collisions and remaining trips per service and pick-up month, from one pass over the trips.

    Equal rows are counted first. Of the distinct rows that share a deduplication key one remains and the others are
    collisions; all of them lie in the same month.
    """
    distinct = unioned.groupBy(*unioned.columns).agg(F.count(F.lit(1)).alias("_rows"))
    keys = distinct.groupBy(*DEDUP_KEYS).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return keys.groupBy("service_type", month_of(F.col("pickup_datetime")).alias("pickup_month")).agg(
        F.sum(F.col("_rows") - F.col("_distinct")).alias("exact_repeats"),
        F.sum(F.col("_distinct") - 1).alias("key_collisions"), F.count(F.lit(1)).alias("clean_trips"),
    )


def trips_data_quality(green: DataFrame, yellow: DataFrame, unioned: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Per service and pick-up month of the raw trips (NULL is a month): what cleaning removes, and faulty values.

    ``no_vendor``, ``exact_repeats``, ``key_collisions`` and ``clean_trips`` add up to ``raw_trips``. The other counts
    are of raw rows, and a row may be in several; a missing time, distance or total is no fault.
    """
    raw = union_all(_raw_trips(green, "green", "Green"), _raw_trips(yellow, "yellow", "Yellow"))
    ids = checked_broadcast(zones_dim.select(F.col("location_id").alias("_zone")).distinct())
    for side in ("pickup", "dropoff"):
        known = ids.select(F.col("_zone").alias(f"_{side}_zone"))
        raw = raw.join(known, F.col(f"{side}_id") == F.col(f"_{side}_zone"), "left")
    raw = raw.withColumn("unknown_zone", F.col("_pickup_zone").isNull() | F.col("_dropoff_zone").isNull())
    faults = ["not_after_pickup", "zero_distance", "negative_total", "unknown_zone", "total_mismatch"]
    counted = raw.groupBy("service_type", "pickup_month").agg(
        F.count(F.lit(1)).alias("raw_trips"), *[F.count_if(F.col(name)).alias(name) for name in ["no_vendor", *faults]]
    )
    removed = removed_by_cleaning(unioned).select(
        F.col("service_type").alias("_service"), F.col("pickup_month").alias("_month"), "exact_repeats", "key_collisions",
        "clean_trips",
    )
    same = (F.col("service_type") == F.col("_service")) & F.col("pickup_month").eqNullSafe(F.col("_month"))
    cleaning = ["exact_repeats", "key_collisions", "clean_trips"]
    return counted.join(removed, same, "left").fillna(0, cleaning).select(
        "service_type", "pickup_month", "raw_trips", "no_vendor", *cleaning, *faults
    )
