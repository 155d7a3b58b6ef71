"""Lookup joins.

Lookups (zones, payment types) are broadcast only after their row count is
checked against a bound, so a lookup that unexpectedly grows falls back to a
shuffled join instead of exhausting executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is sent whole to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows; otherwise leave it."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_left_default(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_key: str,
    label: str,
    out_label: str,
    key_default=0,
    label_default: str = "Unknown",
) -> DataFrame:
    """Left join on ``coalesce(key, key_default)``; a miss keeps its code and gets ``label_default``.

    The key column itself is replaced by the coalesced code.
    """
    small = checked_broadcast(lookup.select(F.col(lookup_key).alias("_lk"), F.col(label).alias("_lv")))
    keyed = df.withColumn(key, F.coalesce(F.col(key), F.lit(key_default)))
    joined = keyed.join(small, keyed[key] == small["_lk"], "left")
    return joined.withColumn(out_label, F.coalesce(F.col("_lv"), F.lit(label_default))).drop("_lk", "_lv")


def join_zone_roles(
    df: DataFrame,
    zones: DataFrame,
    roles: dict[str, str],
    how: str = "left",
    zone_key: str = "location_id",
    fields: tuple[str, ...] = ("borough", "zone"),
) -> DataFrame:
    """Join the zone lookup once per role (``{prefix: id column}``), adding ``{prefix}_{field}``.

    With ``how="left"`` every row is kept and a missing zone reads NULL; with
    ``how="inner"`` rows whose id has no zone drop out.
    """
    small = checked_broadcast(zones.select(zone_key, *fields))
    out = df
    for prefix, id_col in roles.items():
        role = small.select(
            F.col(zone_key).alias(f"_{prefix}_key"), *[F.col(f).alias(f"{prefix}_{f}") for f in fields]
        )
        out = out.join(role, out[id_col] == role[f"_{prefix}_key"], how).drop(f"_{prefix}_key")
    return out
