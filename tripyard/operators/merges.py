"""Merges for append-only landing tables and the incremental fact.

Spark's Parquet tables have no MERGE, so each merge is a join plus a write:

* ``merge_insert_only``: batch rows whose key the target lacks (a left anti
  join); repeats inside the batch are all kept, nothing in the target changes.
* ``merge_files``: the same for a batch of many files, of which each key keeps
  the first file's rows, and with rows dealt as a partitioned table stores them.
* ``first_file_rows``: for a backfill of many files, keep every row of the
  earliest file holding each key. This equals loading the files one by one in
  that order. The earliest file per key is a partial (map-side) aggregate and
  the rows are kept by a semi join on (key, file), which adaptive execution
  splits when one key is hot.
* ``high_water_filter``: rows strictly later than the target's latest time.
* ``merge_upsert``: target rows whose key is not in the batch, plus the batch.
* ``append_new_columns``: align a batch that carries new columns with a target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def merge_insert_only(target: DataFrame, batch: DataFrame, key: str = "unique_row_id") -> DataFrame:
    """Batch rows whose ``key`` does not occur in ``target``."""
    return batch.join(target.select(F.col(key).alias("_tk")), F.col(key) == F.col("_tk"), "left_anti")


def merge_files(target: DataFrame, batch: DataFrame, slices: str, order: Column, key: str = "unique_row_id") -> DataFrame:
    """Batch rows of the first file (smallest ``order``) holding each ``key``, without keys that ``target`` has.

    ``slices`` is a column that rows with equal keys have in common. One shuffle deals the batch, and the keys of
    ``target``, by this column and the key. A row is kept if its file is the first of its key, the target counting as
    the earliest file. So the volume shuffled grows with the batch only, however many keys repeat, and every partition
    of the result is a slice that can be written as it is.
    """
    known = target.select(slices, key).withColumn("_place", F.lit(0))
    files = batch.withColumns({"_order": order, "_place": F.lit(1)}).where(F.col("_order").isNotNull())
    dealt = files.unionByName(known, allowMissingColumns=True).repartitionByRange(slices, key)
    place = F.rank().over(Window.partitionBy(slices, key).orderBy("_place", "_order"))
    return dealt.withColumn("_rank", place).where("_rank = 1 and _place = 1").drop("_order", "_place", "_rank")


def first_file_rows(rows: DataFrame, order: Column, key: str = "unique_row_id") -> DataFrame:
    """Rows of the first file (smallest ``order``) holding each ``key``, repeats in that file included."""
    ranked = rows.withColumn("_order", order)
    firsts = ranked.groupBy(F.col(key).alias("_fk")).agg(F.min("_order").alias("_fo"))
    kept = ranked.join(firsts, (F.col(key) == F.col("_fk")) & (F.col("_order") == F.col("_fo")), "left_semi")
    return kept.drop("_order")


def high_water_mark(target: DataFrame, ts: str):
    """The target's largest ``ts`` (one scalar, pushed into later scans as a literal); None when empty."""
    return target.agg(F.max(ts).alias("m")).first()["m"]


def high_water_filter(rows: DataFrame, ts: str, mark) -> DataFrame:
    """Rows strictly later than ``mark``; every row (NULL times included) when there is no mark."""
    if mark is None:
        return rows
    literal = F.lit(mark.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())
    return rows.where(F.col(ts) > literal)


def merge_upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target rows whose ``key`` is absent from the batch, plus every batch row."""
    keep = target.join(batch.select(F.col(key).alias("_bk")), F.col(key) == F.col("_bk"), "left_anti")
    return keep.unionByName(batch.select(*target.columns))


def new_columns(target_schema: T.StructType, batch: DataFrame) -> list[T.StructField]:
    """Columns of ``batch`` that the target lacks, in the batch's order."""
    have = {f.name for f in target_schema.fields}
    return [f for f in batch.schema.fields if f.name not in have]


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows with NULL in the batch's new columns, plus the batch; target columns first."""
    added = new_columns(target.schema, batch)
    columns = target.columns + [f.name for f in added]
    widened = target.withColumns({f.name: F.lit(None).cast(f.dataType) for f in added})
    return widened.select(*columns).unionByName(batch.select(*columns))
