"""Top-k by a measure, planned as ``TakeOrderedAndProject`` (per-task top-k, then a merge)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int = 1, tiebreak: list[str] | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; NULL sorts last; ties go to the smallest tiebreak."""
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in (tiebreak or [])]
    return df.orderBy(*order).limit(k)
