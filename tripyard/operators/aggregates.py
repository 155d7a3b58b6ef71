"""Aggregations that Spark runs as partial (map-side) plus final hash aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_as_double(col: Column) -> Column:
    """Mean of the non-NULL values as a double: ``sum / count``, NULL when there are none."""
    return F.sum(col).cast("double") / F.count(col)
