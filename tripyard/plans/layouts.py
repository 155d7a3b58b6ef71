"""Table layouts: external, stored, and partitioned-plus-clustered copies of a trip table.

The partitioned copy is split by drop-off date and sorted by vendor inside
each date, so a query on a range of drop-off dates reads only those dates'
files. A filter on the drop-off timestamp alone does not prune partitions, so
range queries also filter the date column; the plan then shows the range under
``PartitionFilters``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.sources.writers import external_table, materialize_table, write_partitioned_clustered

DATE_COLUMN = "dropoff_date"


def partitioned_trip_copy(trips: DataFrame, path: str, ts: str = "tpep_dropoff_datetime",
                          cluster_by: str = "VendorID", spread_by: str = "tpep_pickup_datetime") -> DataFrame:
    """Replace the table at ``path`` with ``trips`` partitioned by drop-off date, sorted by vendor."""
    stored = write_partitioned_clustered(trips, path, ts, cluster_by, DATE_COLUMN, spread_by)
    return stored.select(*trips.columns, DATE_COLUMN)


def _ts(d) -> F.Column:
    return F.lit(d.strftime("%Y-%m-%d %H:%M:%S")).cast(T.TimestampNTZType())


def vendors_in_range(trips: DataFrame, lo: dt.datetime, hi: dt.datetime, ts: str = "tpep_dropoff_datetime",
                     partitioned: bool = False) -> DataFrame:
    """Distinct vendors of trips dropped off in the closed range ``[lo, hi]``.

    On the partitioned copy the range is also stated on the date column, so
    only the dates from ``lo`` to ``hi`` are read.
    """
    cond = F.col(ts).between(_ts(lo), _ts(hi))
    if partitioned:
        cond = F.col(DATE_COLUMN).between(F.lit(lo.date()), F.lit(hi.date())) & cond
    return trips.where(cond).select("VendorID").distinct()


def layout_counts(table: DataFrame, kind: str) -> DataFrame:
    """Row count, distinct non-NULL pick-up locations and zero-fare trips of one table."""
    return table.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("PULocationID").alias("distinct_pickup_locations"),
        F.count_if(F.col("fare_amount") == F.lit(0.0)).cast("bigint").alias("zero_fare_trips"),
    ).select(F.lit(kind).alias("table_kind"), "row_count", "distinct_pickup_locations", "zero_fare_trips")


def warehouse_table_layouts(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """External table over ``files``, a stored copy and a partitioned copy; counts of each."""
    name = f"trips_external_{uuid.uuid4().hex[:8]}"
    ext = external_table(spark, name, files)
    stored = materialize_table(ext, f"{out_dir}/stored")
    laid_out = partitioned_trip_copy(ext, f"{out_dir}/partitioned")
    parts = [layout_counts(ext, "external"), layout_counts(stored, "stored"), layout_counts(laid_out, "partitioned")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
