"""Helpers for intermediate tables: storing them, numbering their rows, and running totals of groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.session import run_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the place within the partition in its low 33 bits


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor reaches, so a lost executor costs its tasks and not the
    whole lineage, and steps that use the table twice see the same rows.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    """How many partitions the session gives a shuffle."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_running_total(groups: DataFrame, amount: str, order: list[str], total: str) -> DataFrame:
    """Add to a table of one row per partition or bucket the sum of ``amount`` over all rows before it."""
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return groups.withColumn(total, F.coalesce(F.sum(amount).over(before), F.lit(0)).cast("long"))


def numbered(df: DataFrame, order: list[str], number: str) -> DataFrame:
    """Number all rows from 0 in the given order, without bringing them into one task.

    Rows are range-partitioned and sorted; a row's number is its place in its partition plus the rows of the
    partitions before it. Rows that tie in every column of ``order`` are numbered in any order. ``df`` should be
    narrow: it is stored once.
    """
    place = F.monotonically_increasing_id()
    ranged = df.repartitionByRange(shuffle_partitions(df), *order).sortWithinPartitions(*order)
    placed = stored(
        ranged.select(
            "*", F.shiftright(place, _ROW_BITS).alias("_part"), place.bitwiseAND((1 << _ROW_BITS) - 1).alias("_place")
        ),
        "numbered",
    )
    parts = with_running_total(placed.groupBy("_part").count(), "count", ["_part"], "_before").drop("count")
    return placed.join(parts, "_part").withColumn(number, F.col("_before") + F.col("_place")).drop(
        "_part", "_place", "_before"
    )
