"""Reproducible shuffle into shards: a Feistel permutation of global row numbers.

A row's place in the shuffled order is computed from its number alone, so its shard and slot are known without
moving any row, and the same input, seed and shard count always give the same shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import numbered

_ROUNDS = 6
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _scrambled(values: np.ndarray, key: int) -> np.ndarray:
    mixed = (values + np.uint64(key)) * _MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def permuted(numbers: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Map each of the numbers 0 to ``count`` - 1 to another of them, one to one.

    A Feistel network permutes the next power of four; a number that lands outside the range walks on along its
    cycle until it is inside.
    """
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        values = out[outside]
        left, right = values >> half, values & mask
        for step in range(_ROUNDS):
            left, right = right, left ^ (_scrambled(right, (seed * _ROUNDS + step) % (1 << 63)) & mask)
        out[outside] = (left << half) | right
        outside = outside[out[outside] >= count]
    return out.astype(np.int64)


def sharded(df: DataFrame, order: list[str], shards: int, seed: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shards differ by one row at most. ``order`` names columns that fix each row's number; nulls sort first, and
    rows that tie in all of them are interchangeable. An empty table stays empty. Columns already called ``shard``
    or ``slot`` are replaced.
    """
    rows = numbered(df.drop("shard", "slot"), order, "_row")
    count = rows.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), count, seed))

    return (
        rows.withColumn("_place", place("_row"))
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_row", "_place")
    )
