"""First row per group.

``keep_first`` is ``row_number() = 1`` over a window. Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so each task keeps one row
per group before anything is exchanged and a hot group cannot pile up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key group by ``order``; NULL keys group together."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
