"""Trip, tip and revenue analyses over the raw feeds and the revenue mart.

Dates, zones and thresholds are arguments. Period filters are half-open
ranges on the raw timestamp so that they reach the Parquet scan; top-1
questions order by the measure and then by the label, so ties resolve the same
way on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions import day_of
from tripyard.functions.timeparts import epoch_seconds
from tripyard.operators import checked_broadcast, filter_calendar, filter_time_range, top_k

MONEY_SUM = T.DecimalType(18, 3)


def short_trips(green: DataFrame, start, end, miles: float = 1.0) -> DataFrame:
    """Trips picked up in ``[start, end)`` with distance at most ``miles``; one row ``n``."""
    rows = filter_time_range(green, "lpep_pickup_datetime", start, end)
    return rows.where(F.col("trip_distance") <= F.lit(miles)).agg(F.count(F.lit(1)).alias("n"))


def daily_max_distance(green: DataFrame, cap: float = 100.0) -> DataFrame:
    """Largest distance below ``cap`` per pick-up date."""
    rows = green.where(F.col("lpep_pickup_datetime").isNotNull() & (F.col("trip_distance") < F.lit(cap)))
    return rows.groupBy(day_of(F.col("lpep_pickup_datetime")).alias("pickup_day")).agg(
        F.max("trip_distance").alias("max_distance")
    )


def longest_trip_day(green: DataFrame, cap: float = 100.0) -> DataFrame:
    """The pick-up day of the longest trip below ``cap``, and that distance."""
    best = top_k(daily_max_distance(green, cap), "max_distance", 1, tiebreak=["pickup_day"])
    return best.select("pickup_day", F.col("max_distance").alias("trip_distance"))


def _zone_id(col: str) -> F.Column:
    return F.col(col).try_cast("int")


def _daily_zone_sums(green: DataFrame, zones: DataFrame, day: dt.date) -> DataFrame:
    rows = filter_time_range(green, "lpep_pickup_datetime", day, day + dt.timedelta(days=1))
    lookup = checked_broadcast(zones.select(F.col("locationid").cast("int").alias("_zid"), "zone"))
    joined = rows.join(lookup, _zone_id("PULocationID") == F.col("_zid"), "inner")
    return joined.groupBy("zone").agg(
        F.sum(F.col("total_amount").cast(MONEY_SUM)).alias("total_amount"),
        F.count(F.lit(1)).alias("trips"),
    )


def daily_zone_total_amount(green: DataFrame, zones: DataFrame, day: dt.date) -> DataFrame:
    """Exact total amount and trip count per pick-up zone name on one day (trips with a zone)."""
    sums = _daily_zone_sums(green, zones, day)
    return sums.select("zone", F.col("total_amount").cast("double").alias("total_amount"), "trips")


def top_pickup_zone(green: DataFrame, zones: DataFrame, day: dt.date) -> DataFrame:
    """The pick-up zone name with the largest total amount on one day, and that sum."""
    best = top_k(_daily_zone_sums(green, zones, day), "total_amount", 1, tiebreak=["zone"])
    return best.select("zone", F.col("total_amount").cast("double").alias("total_amount"))


def largest_tip_dropoff(green: DataFrame, zones: DataFrame, pickup_location: int, start, end) -> DataFrame:
    """Drop-off zone and tip of the best-tipped trip from the zone named like ``pickup_location``.

    Trips are inner-joined to the zones as pick-up and drop-off; trips whose
    pick-up zone carries that name (same-named zones included) compete.
    """
    lookup = checked_broadcast(zones.select(F.col("locationid").cast("int").alias("id"), "zone"))
    wanted = lookup.where(F.col("id") == F.lit(pickup_location)).select(F.col("zone").alias("_want"))
    rows = filter_time_range(green, "lpep_pickup_datetime", start, end)
    pu = lookup.select(F.col("id").alias("_pu"), F.col("zone").alias("pickup_zone"))
    do = lookup.select(F.col("id").alias("_do"), F.col("zone").alias("dropoff_zone"))
    joined = (
        rows.join(pu, _zone_id("PULocationID") == F.col("_pu"), "inner")
        .join(do, _zone_id("DOLocationID") == F.col("_do"), "inner")
        .join(F.broadcast(wanted), F.col("pickup_zone") == F.col("_want"), "left_semi")
    )
    best = top_k(joined.select("dropoff_zone", "tip_amount"), "tip_amount", 1, tiebreak=["dropoff_zone"])
    return best


def loaded_row_counts(*landing: DataFrame) -> DataFrame:
    """Rows per monthly file of the landing tables, with service, year and month from the name."""
    names = None
    for df in landing:
        part = df.select("filename")
        names = part if names is None else names.unionByName(part)
    counts = names.groupBy("filename").agg(F.count(F.lit(1)).alias("row_count"))
    pattern = r"^(yellow|green)_tripdata_(\d{4})-(\d{2})"
    return counts.select(
        "filename",
        F.regexp_extract("filename", pattern, 1).alias("service"),
        F.regexp_extract("filename", pattern, 2).cast("int").alias("year"),
        F.regexp_extract("filename", pattern, 3).cast("int").alias("month"),
        "row_count",
    )


def zero_fare_trips(trips: DataFrame) -> DataFrame:
    """Rows with a fare of exactly zero (negative zero included); one row ``n``."""
    # A range, because file statistics tell negative zero from zero and an equality would skip such files.
    return trips.where((F.col("fare_amount") >= F.lit(-0.0)) & (F.col("fare_amount") <= F.lit(0.0))).agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_pickup_locations(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL pick-up location texts."""
    estimate = F.approx_count_distinct(F.col("PULocationID").cast("string"), rsd)
    return trips.agg(estimate.cast("double").alias("estimate"))


def mart_row_count(mart: DataFrame) -> DataFrame:
    """Number of rows of the mart, as one row ``n``."""
    return mart.agg(F.count(F.lit(1)).alias("n"))


def best_zone_of_year(mart: DataFrame, service: str, year: int) -> DataFrame:
    """The pick-up zone with the most revenue for one service in one year, and that sum."""
    rows = mart.where(
        (F.col("service_type") == F.lit(service))
        & (F.col("revenue_month") >= F.lit(dt.date(year, 1, 1)))
        & (F.col("revenue_month") < F.lit(dt.date(year + 1, 1, 1)))
    )
    sums = rows.groupBy("pickup_zone").agg(
        F.sum("revenue_monthly_total_amount").cast(T.DecimalType(38, 3)).alias("revenue_total_amount")
    )
    return top_k(sums, "revenue_total_amount", 1, tiebreak=["pickup_zone"])


def trips_in_month(mart: DataFrame, service: str, year: int, month: int) -> DataFrame:
    """Sum of monthly trips for one service and month; NULL when the mart has none."""
    rows = mart.where(
        (F.col("service_type") == F.lit(service)) & (F.col("revenue_month") == F.lit(dt.date(year, month, 1)))
    )
    return rows.agg(F.sum("total_monthly_trips").cast("bigint").alias("n"))


def fhv_row_count(fhv: DataFrame, year: int) -> DataFrame:
    """For-hire trips picked up in a year: all rows, and rows with a dispatching base."""
    rows = filter_calendar(fhv, "pickup_datetime", year)
    return rows.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("dispatching_base_num").alias("staged_rows"),
    )


def source_freshness(feeds: dict[str, tuple[DataFrame, str]], as_of: dt.datetime,
                     warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Pass, warn or error per feed by the age in hours of its latest pick-up at ``as_of``."""
    as_of_col = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast(T.TimestampNTZType())
    parts = []
    for source, (df, ts) in feeds.items():
        parts.append(df.agg(F.max(ts).alias("latest")).select(F.lit(source).alias("source"), "latest"))
    latest = parts[0]
    for p in parts[1:]:
        latest = latest.unionByName(p)
    age = (epoch_seconds(as_of_col) - epoch_seconds(F.col("latest"))) / F.lit(3600.0)
    return latest.withColumn("age_hours", age).withColumn(
        "status",
        F.when(F.col("latest").isNull(), "error")
        .when(F.col("age_hours") > error_hours, "error")
        .when(F.col("age_hours") > warn_hours, "warn")
        .otherwise("pass"),
    )
