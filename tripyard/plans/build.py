"""The warehouse build: every model in order, stored, then the data tests.

``build_warehouse`` stages the feeds, unions and cleans the trips, builds the
zone dimension, checks the fact against its declared contract before writing
it, builds the vendor dimension and the revenue mart, and finally runs the 34
declared data tests, whose report is stored beside the models with the run's
status. Each model is written to its own folder below ``out_dir``
and read back, so every later step starts from stored files.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.contracts import require_contract
from tripyard.functions import month_of
from tripyard.plans import quality, staging, warehouse
from tripyard.schemas import FACT_COLUMNS, FACT_CONTRACT
from tripyard.sources.writers import COMPRESSION, materialize_table

log = logging.getLogger(__name__)

# The fact is stored partitioned by pick-up month so merges rewrite only touched months.
FACT_PARTITION = "pickup_month"

# Months that a task may write side by side. Spark sorts the rows of a task by month only if it meets more.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_MONTHS_AT_ONCE = "8"


@dataclass
class RawFeeds:
    """The raw inputs of a build."""

    green: DataFrame
    yellow: DataFrame
    zones: DataFrame
    payment_types: DataFrame
    fhv: DataFrame | None = None


@dataclass
class BuildResult:
    """The stored tables of a build, the data-test report and the failed rules."""
    tables: dict[str, DataFrame]
    report: DataFrame | None = None
    failed: list[tuple] = field(default_factory=list)

    @property
    def mart(self) -> DataFrame:
        return self.tables["monthly_zone_revenue"]

    @property
    def status(self) -> str:
        return "failed" if self.failed else "passed"


REPORT = "data_test_report"


def run_status(spark: SparkSession, out_dir: str) -> str:
    """'passed' or 'failed' of the build stored below ``out_dir``, for jobs that start after it."""
    return spark.read.parquet(f"{out_dir}/{REPORT}").agg(F.max("run_status")).first()[0]


def write_fact(fact: DataFrame, path: str, mode: str = "overwrite", by_time: bool = False) -> DataFrame:
    """Check the fact against its contract, write it partitioned by pick-up month, read it back.

    A fact whose columns differ from the contract raises before anything is
    written, so an existing table stays as it was. ``by_time`` says that the
    fact's partitions are already slices by pick-up time: they are written as
    they are, which saves a shuffle of the whole fact. A slice holds few months,
    so a file is kept open for each instead of sorting (and spilling) the rows.
    """
    require_contract(fact, FACT_CONTRACT)
    partitioned = fact.withColumn(FACT_PARTITION, month_of(F.col("pickup_datetime")))
    # Range-partitioning on (month, trip_id) gives each task a contiguous slice of one or two months, so a month
    # is stored as (its size / partition size) files instead of one small file per task; trip_id, an MD5,
    # spreads a busy month evenly over tasks.
    laid_out = partitioned if by_time else partitioned.repartitionByRange(FACT_PARTITION, "trip_id")
    writer = laid_out.write.mode(mode).option("compression", COMPRESSION).partitionBy(FACT_PARTITION)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")
    conf = fact.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, _MONTHS_AT_ONCE if by_time else before)
    try:
        writer.parquet(path)
    finally:
        conf.set(_OPEN_FILES, before)
    return read_fact(fact.sparkSession, path)


FACT_STORED = T.StructType(list(FACT_CONTRACT.fields) + [T.StructField(FACT_PARTITION, T.DateType())])


def read_stored_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact with its partition column; an empty fact reads as no rows."""
    return spark.read.schema(FACT_STORED).parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact with its contract columns (the partition column is storage only)."""
    return read_stored_fact(spark, path).select(*FACT_COLUMNS)


def build_warehouse(spark: SparkSession, raw: RawFeeds, out_dir: str, window: tuple | None = None,
                    run_tests: bool = True, fail_on_test_failure: bool = False,
                    store_staging: bool = True) -> BuildResult:
    """Build, store and test the star schema below ``out_dir``.

    Every rule's outcome and the run's status are stored as ``data_test_report``;
    ``run_status`` reads the status back. ``window`` is the optional development window on pick-up times. With
    ``fail_on_test_failure`` a failing data test raises ``DataTestFailure``
    after everything is written; otherwise the failures are in the result.
    With ``store_staging=False`` the staged feeds and their union stay views
    (nothing written), which saves two full copies of the trips on large runs;
    the clean trips, dimensions, fact and mart are always stored.
    """
    t: dict[str, DataFrame] = {}
    lazy = {"stage_green", "stage_yellow", "stage_fhv", "trips_unioned"} if not store_staging else set()

    def store(steps: dict[str, DataFrame]) -> None:
        """Write independent models as concurrent Spark jobs and keep them read back."""
        for name in [n for n in steps if n in lazy]:
            t[name] = steps.pop(name)
        if not steps:
            return
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            futures = {n: pool.submit(materialize_table, df, f"{out_dir}/{n}") for n, df in steps.items()}
            for name, future in futures.items():
                t[name] = future.result()

    first = {
        "stage_green": staging.stage_green(raw.green, window),
        "stage_yellow": staging.stage_yellow(raw.yellow, window),
        "dim_zones": warehouse.dim_zones(raw.zones),
    }
    if raw.fhv is not None:
        first["stage_fhv"] = staging.stage_fhv(raw.fhv)
    store(first)
    store({"trips_unioned": warehouse.trips_unioned(t["stage_green"], t["stage_yellow"])})
    store({"trips_clean": warehouse.trips_clean(t["trips_unioned"], raw.payment_types, by_time=True)})
    fact = warehouse.fact_trips(t["trips_clean"], t["dim_zones"])
    t["fact_trips"] = write_fact(fact, f"{out_dir}/fact_trips", by_time=True)
    store({
        "dim_vendors": warehouse.dim_vendors(t["fact_trips"]),
        "monthly_zone_revenue": warehouse.monthly_zone_revenue(t["fact_trips"]),
    })
    result = BuildResult(tables=t)
    if run_tests:
        tables = dict(t, payment_types=raw.payment_types)
        report = quality.with_run_status(quality.check_suite(spark, tables))
        result.report = materialize_table(report, f"{out_dir}/{REPORT}")
        result.failed = quality.failed_rules(result.report)
        for table, test, columns, n in result.failed:
            log.warning("data test failed: %s %s(%s): %d", table, test, columns, n)
        if result.failed and fail_on_test_failure:
            raise quality.DataTestFailure(result.failed)
    return result
