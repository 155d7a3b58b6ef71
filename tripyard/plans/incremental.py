"""Incremental maintenance of the trip fact.

An incremental run takes the clean trips picked up strictly after the fact's
latest pick-up (one scalar, passed to the scan as a literal) and merges them
into the fact on ``trip_id``. The fact is partitioned by pick-up month and
``trip_id`` hashes the pick-up time, so a key never changes partition: the
merge rewrites only the months where batch keys already exist, via a dynamic
partition overwrite from a staged copy (a table is never overwritten while it
is being read), and appends the other rows.

The high-water mark is strict and shared by both services, so late rows,
rows at exactly the mark and everything after a far-future pick-up are not
added; a full refresh rebuilds from all rows. An existing but empty fact is
treated as a first build.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.contracts import require_contract
from tripyard.functions import month_of
from tripyard.operators.merges import append_new_columns, high_water_filter, high_water_mark, merge_upsert
from tripyard.plans import build, landing, quality, staging, warehouse
from tripyard.schemas import FACT_COLUMNS, FACT_CONTRACT
from tripyard.session import shared_dir
from tripyard.sources.writers import materialize_table, path_exists

PARTITION = build.FACT_PARTITION
log = logging.getLogger(__name__)


def fact_exists(spark: SparkSession, path: str) -> bool:
    """Whether a fact is stored at ``path``."""
    return path_exists(spark, path)


def upsert_fact(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge fact rows into the stored fact on ``trip_id``: matching keys are replaced, the rest inserted.

    Only months where a batch key already exists are rewritten (from a staged
    copy, by dynamic partition overwrite); batch rows of every other month are
    appended. An incremental batch after the high-water mark normally matches
    no stored key, so the merge writes only new files. Rerunning the same batch
    changes nothing. A batch whose columns differ from the fact's contract is
    refused before anything is written.
    """
    require_contract(batch, FACT_CONTRACT)
    shared_dir(spark)
    batch = batch.withColumn(PARTITION, month_of(F.col("pickup_datetime")))
    batch = batch.checkpoint(eager=True)
    months = [r[0] for r in batch.select(PARTITION).distinct().collect()]
    if not months:
        return build.read_fact(spark, path)
    stored = build.read_stored_fact(spark, path).where(_in_months(months))
    keys = batch.select(F.col("trip_id").alias("_bk"))
    matched = stored.join(keys, F.col("trip_id") == F.col("_bk"), "left_semi")
    rewrite = [r[0] for r in matched.select(PARTITION).distinct().collect()]
    if rewrite:
        in_rewrite = _in_months(rewrite)
        merged = merge_upsert(stored.where(in_rewrite), batch.where(in_rewrite), "trip_id")
        staged = f"{shared_dir(spark).rstrip('/')}/tripyard-upsert-{uuid.uuid4().hex[:12]}"
        _by_month(merged).write.mode("overwrite").partitionBy(PARTITION).parquet(staged)
        (
            spark.read.schema(build.FACT_STORED).parquet(staged).select(*FACT_COLUMNS, PARTITION)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION).parquet(path)
        )
        # Rows with no pick-up time have a NULL month: they are not among the rewritten months unless it is.
        batch = batch.where(~F.coalesce(in_rewrite, F.lit(False)))
    _by_month(batch).write.mode("append").partitionBy(PARTITION).parquet(path)
    return build.read_fact(spark, path)


def _by_month(rows: DataFrame) -> DataFrame:
    """Rows in contiguous (month, trip_id) slices per task, so each month is written as a few files."""
    return rows.repartitionByRange(PARTITION, "trip_id")


def _in_months(months: list) -> F.Column:
    """Rows of the given partition months (a short list; None stands for the NULL month)."""
    present = [m for m in months if m is not None]
    cond = F.col(PARTITION).isin(present) if present else F.lit(False)
    if None in months:
        cond = cond | F.col(PARTITION).isNull()
    return cond


def run_fact(spark: SparkSession, clean: DataFrame, zones_dim: DataFrame, path: str,
             full_refresh: bool = False, by_time: bool = False) -> DataFrame:
    """One run of the incremental fact: a full build the first time (or on refresh), else a merge.

    ``by_time`` says that the partitions of ``clean`` are slices by pick-up time, as ``clean_trips_from`` leaves them.
    """
    current = build.read_fact(spark, path) if fact_exists(spark, path) else None
    mark = None if (current is None or full_refresh) else high_water_mark(current, "pickup_datetime")
    if mark is None and (current is None or full_refresh or current.limit(1).count() == 0):
        return build.write_fact(warehouse.fact_trips(clean, zones_dim), path, by_time=by_time)
    fresh = high_water_filter(clean, "pickup_datetime", mark)
    return upsert_fact(spark, path, warehouse.fact_trips(fresh, zones_dim))


def clean_trips_from(green_raw: DataFrame, yellow_raw: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Clean trips from raw (or landing) green and yellow rows, every partition a slice by pick-up time."""
    return warehouse.trips_clean(
        warehouse.trips_unioned(staging.stage_green(green_raw), staging.stage_yellow(yellow_raw)), payment_types,
        by_time=True,
    )


def monthly_files(rows: DataFrame) -> dict[str, list[str]]:
    """The file names of a feed by month, 'YYYY-MM'; a feed has a few files a month.

    Selecting rows by these names lets the scan skip row groups of other files, which a pattern on the name cannot.
    """
    names = [row["filename"] for row in rows.select("filename").distinct().collect()]
    by_month: dict[str, list[str]] = {}
    for name in sorted(names):
        found = re.search(r"_(\d{4}-\d{2})\.csv", name)
        by_month.setdefault(found[1] if found else "", []).append(name)
    return by_month


def rows_through(rows: DataFrame, month: str) -> DataFrame:
    """The rows of a feed's files up to and including ``month`` ('YYYY-MM')."""
    names = [name for key, files in monthly_files(rows).items() if key <= month for name in files]
    return rows.where(F.col("filename").isin(names))


def append_with_new_columns(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Append a batch carrying new columns to the Parquet table at ``path``.

    The batch's files carry the wider schema and the table is read with schema
    merging, so old rows read NULL in the new columns; no existing column is
    dropped or retyped. Returns the table: old columns in order, then the new ones.
    """
    target = spark.read.parquet(path)
    widened = append_new_columns(target.limit(0), batch)
    batch.select(*widened.columns).write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path).select(*widened.columns)


def monthly_cycle(spark: SparkSession, landing_tables: dict[str, landing.LandingTable], month_batches: dict,
                  zones: DataFrame, payment_types: DataFrame, fact_path: str, out_dir: str,
                  run_tests: bool = True) -> DataFrame:
    """For each new month in order: land its rows, refresh the fact incrementally, refresh vendors and mart.

    ``month_batches`` maps 'YYYY-MM' to ``{service: raw rows of that month's file}``.
    The clean trips are rebuilt from all landing rows; only those after the
    fact's mark are merged, and that bound reaches the dedup before its shuffle.
    The first month builds the vendor dimension and the mart from the whole
    fact; later months recompute only the pick-up months the merge touched
    (see ``refresh_marts``), so a cycle reads a few fact partitions, not the
    whole fact. After the last month the data tests of the refreshed tables
    run; failures are logged. Returns the final revenue mart.
    """
    zones_dim = warehouse.dim_zones(zones)
    mart = vendors = fact = None
    for month in sorted(month_batches):
        for service, rows in month_batches[month].items():
            landing_tables[service].append(landing.stamp_batch(rows, service), order=F.col("filename"))
        mark = high_water_mark(build.read_fact(spark, fact_path), "pickup_datetime") \
            if fact_exists(spark, fact_path) else None
        clean = clean_trips_from(
            landing_tables["green"].read_since(mark).drop("unique_row_id"),
            landing_tables["yellow"].read_since(mark).drop("unique_row_id"),
            payment_types,
        )
        fact = run_fact(spark, clean, zones_dim, fact_path, by_time=True)
        vendors, mart = refresh_marts(spark, fact_path, mark, vendors, mart, f"{out_dir}/marts/{month}")
    if run_tests and mart is not None:
        tables = {"fact_trips": fact, "dim_vendors": vendors, "monthly_zone_revenue": mart, "dim_zones": zones_dim,
                  "payment_types": payment_types}
        rules = [r for r in quality.warehouse_rules() if r.table in tables]
        for table, test, columns, n in quality.failed_rules(quality.check_suite(spark, tables, rules)):
            log.warning("data test failed after the monthly cycle: %s %s(%s): %d", table, test, columns, n)
    return mart


def touched_months(spark: SparkSession, fact_path: str, mark) -> list:
    """Pick-up months of the stored fact holding trips picked up strictly after ``mark``.

    A merge after the mark writes only the months of its batch rows, all of
    which lie after the mark, so these are exactly the months it changed. The
    partition filter from the mark's month on keeps the scan to those months.
    """
    first = dt.date(mark.year, mark.month, 1)
    stored = build.read_stored_fact(spark, fact_path).where(F.col(PARTITION) >= F.lit(first))
    after = high_water_filter(stored, "pickup_datetime", mark)
    return sorted(r[0] for r in after.select(PARTITION).distinct().collect())


def refresh_marts(spark: SparkSession, fact_path: str, mark, vendors: DataFrame | None, mart: DataFrame | None,
                  out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The vendor dimension and the revenue mart after a fact run, stored below ``out_dir``.

    Without earlier tables (or without a mark) both are built from the whole
    fact. Otherwise a mart row depends only on the fact rows of its revenue
    month, which is the fact's partition month: months the run did not touch
    keep their rows, touched months are recomputed from their partitions
    alone. Vendors only ever appear (a merge keeps each row's vendor), so the
    dimension is the old vendors plus those of the touched months.
    """
    if vendors is None or mart is None or mark is None:
        fact = build.read_fact(spark, fact_path)
        return (materialize_table(warehouse.dim_vendors(fact), f"{out_dir}/dim_vendors"),
                materialize_table(warehouse.monthly_zone_revenue(fact), f"{out_dir}/monthly_zone_revenue"))
    months = touched_months(spark, fact_path, mark)
    if not months:
        return vendors, mart
    fresh = build.read_stored_fact(spark, fact_path).where(F.col(PARTITION).isin(months)).select(*FACT_COLUMNS)
    kept = mart.where(~F.col("revenue_month").isin(months) | F.col("revenue_month").isNull())
    new_mart = kept.unionByName(warehouse.monthly_zone_revenue(fresh))
    new_vendors = warehouse.dim_vendors(vendors.select("vendor_id").unionByName(fresh.select("vendor_id")))
    return (materialize_table(new_vendors, f"{out_dir}/dim_vendors"),
            materialize_table(new_mart, f"{out_dir}/monthly_zone_revenue"))
