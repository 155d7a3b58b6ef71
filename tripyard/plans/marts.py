"""Further marts on the warehouse.

* ``zone_pair_monthly_trips``: trips, distance and revenue per pick-up and
  drop-off zone name, calendar month and service, from the trip fact.
* ``fhv_monthly_base_trips``: for-hire trips per pick-up month and dispatching
  base, with base numbers normalized (spaces trimmed, upper case) so that the
  same base written differently counts once; shared rides counted apart.
* ``quarterly_revenue_growth``: trips and revenue per service, year and
  quarter, with the change against the same quarter of the year before.

Each is a partial-then-final aggregate, so a hot zone pair, base or quarter
holding a large share of the trips is combined map-side before the shuffle.
The year-over-year step runs on the aggregated rows only (services x years x
4 quarters), never on trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import fill_default, month_of

UNKNOWN_ZONE = "Unknown Zone"


def zone_pair_monthly_trips(fact: DataFrame) -> DataFrame:
    """Trips, distance and revenue per pick-up and drop-off zone name, month and service."""
    return fact.groupBy(
        fill_default(F.col("pickup_zone"), UNKNOWN_ZONE).alias("pickup_zone"),
        fill_default(F.col("dropoff_zone"), UNKNOWN_ZONE).alias("dropoff_zone"),
        month_of(F.col("pickup_datetime")).alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("total_amount").alias("total_amount"),
    )


def normalized_base(col: F.Column) -> F.Column:
    """A dispatching base number with surrounding spaces removed, in upper case; blank becomes NULL."""
    return F.nullif(F.upper(F.trim(col)), F.lit(""))


def fhv_monthly_base_trips(staged_fhv: DataFrame) -> DataFrame:
    """For-hire trips and shared rides per pick-up month and normalized dispatching base.

    Trips without a pick-up time are counted under a NULL month.
    """
    return staged_fhv.groupBy(
        month_of(F.col("pickup_datetime")).alias("pickup_month"),
        normalized_base(F.col("dispatching_base_num")).alias("dispatching_base"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("sr_flag") == 1).cast("bigint").alias("shared_trips"),
    )


def quarterly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Trips and revenue per service, year and quarter, and the growth against the same quarter a year earlier.

    ``prev_year_revenue`` is the revenue of the same service and quarter in
    the calendar year just before; it is NULL when that quarter has no trips.
    ``yoy_growth_pct`` is ``100 * (revenue - prev_year_revenue) /
    prev_year_revenue``, NULL when there is no earlier revenue or it is zero.
    Trips without a pick-up time belong to no quarter and are left out.
    """
    quarters = fact.where(F.col("pickup_datetime").isNotNull()).groupBy(
        F.col("service_type"),
        F.year("pickup_datetime").alias("year"),
        F.quarter("pickup_datetime").alias("quarter"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
    )
    earlier = Window.partitionBy("service_type", "quarter").orderBy("year")
    prev = F.when(F.lag("year").over(earlier) == F.col("year") - F.lit(1), F.lag("revenue").over(earlier))
    with_prev = quarters.withColumn("prev_year_revenue", prev)
    growth = F.when(
        F.col("prev_year_revenue") != F.lit(0),
        F.lit(100.0) * (F.col("revenue") - F.col("prev_year_revenue")).cast("double")
        / F.col("prev_year_revenue").cast("double"),
    )
    return with_prev.withColumn("yoy_growth_pct", growth)
