"""Set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
