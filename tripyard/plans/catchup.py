"""Catching up with trips that the incremental fact missed.

An incremental run adds only trips picked up after the latest one it has, so trips delivered late, trips without a
pick-up time and corrected drop-offs never reach the fact. ``catch_up`` compares the stored fact with a rebuild of the
clean trips and merges what differs, which repairs the fact without writing its unchanged months again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions import month_of
from tripyard.plans import build, incremental, warehouse
from tripyard.session import shared_dir


def missed_trips(fact: DataFrame, clean: DataFrame) -> DataFrame:
    """Clean trips that ``fact`` lacks (``late`` true) or holds with another drop-off time (``late`` false).

    A missing drop-off differs from any time. Only the keys and drop-offs of the fact are read and shuffled.
    """
    known = fact.select(F.col("trip_id").alias("_id"), F.col("dropoff_datetime").alias("_dropoff"))
    compared = clean.join(known, F.col("trip_id") == F.col("_id"), "left")
    late = F.col("_id").isNull()
    changed = ~F.col("dropoff_datetime").eqNullSafe(F.col("_dropoff"))
    return compared.where(late | changed).withColumn("late", late).drop("_id", "_dropoff")


def _per_month(trips: DataFrame, **counts: F.Column) -> DataFrame:
    return trips.groupBy("service_type", month_of(F.col("pickup_datetime")).alias("revenue_month")).agg(
        *[F.count_if(condition).alias(name) for name, condition in counts.items()]
    )


def catch_up(spark: SparkSession, fact_path: str, clean: DataFrame, zones_dim: DataFrame, out_dir: str) -> DataFrame:
    """Merge the trips that the fact at ``fact_path`` missed, then rebuild vendors and mart below ``out_dir``.

    ``clean`` holds the clean trips of all raw rows. Late trips are inserted and corrected ones replaced, after the batch
    is checked against the fact's contract. Returns one row per service and pick-up month of the resulting fact, the
    month NULL where trips have no pick-up time: trips before, late and corrected trips, and trips after. Running it
    again finds nothing left to do.
    """
    shared_dir(spark)
    every = F.lit(True)
    before = _per_month(build.read_fact(spark, fact_path), trips_before=every).checkpoint(eager=True)
    missed = missed_trips(build.read_fact(spark, fact_path), clean).checkpoint(eager=True)
    fact = incremental.upsert_fact(spark, fact_path, warehouse.fact_trips(missed.drop("late"), zones_dim))
    incremental.refresh_marts(spark, fact_path, None, None, None, out_dir)
    found = _per_month(missed, late_trips=F.col("late"), corrected_trips=~F.col("late"))
    parts = [before, found, _per_month(fact, trips_after=every)]
    counts = ["trips_before", "late_trips", "corrected_trips", "trips_after"]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    # A few rows per service and month are added up, which also puts trips without a month together.
    return stacked.groupBy("service_type", "revenue_month").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in counts]
    )
