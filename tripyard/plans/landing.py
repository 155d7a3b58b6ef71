"""Fingerprinted landing tables and the monthly ingest.

A landing table holds every loaded row of one service with ``unique_row_id``
(the row fingerprint) and ``filename`` in front. Loads are insert-only: a row
is inserted when its fingerprint is absent from the table, so loading a file
again adds nothing, while repeats inside one file are all kept.

Storage: Parquet partitioned by ``landing_month``, the month of the row's
pick-up (or drop-off when the pick-up is missing). The fingerprint contains
both times, so rows with equal fingerprints share that month, and a merge only
reads the months present in the batch instead of the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions import row_fingerprint
from tripyard.operators.merges import first_file_rows, merge_files, merge_insert_only
from tripyard.session import run_dir, shared_dir
from tripyard.schemas import RAW_BY_SERVICE, TIME_COLUMNS, landing_columns, landing_schema
from tripyard.sources import delivered
from tripyard.sources.writers import path_exists

PARTITION = "landing_month"


def fingerprint_columns(service: str) -> list[str]:
    """The seven raw columns the fingerprint hashes, in hashing order."""
    pickup, dropoff = TIME_COLUMNS[service]
    return ["VendorID", pickup, dropoff, "PULocationID", "DOLocationID", "fare_amount", "trip_distance"]


def fingerprint(service: str) -> Column:
    """The service's fingerprint column."""
    schema = RAW_BY_SERVICE[service]
    names = fingerprint_columns(service)
    return row_fingerprint([F.col(n) for n in names], [schema[n].dataType for n in names])


def stamp_batch(rows: DataFrame, service: str, order: Column | None = None) -> DataFrame:
    """Landing columns: fingerprint, file name, then the raw columns in file order; ``_order`` too if given."""
    added = {"unique_row_id": fingerprint(service)} | ({} if order is None else {"_order": order})
    return rows.withColumns(added).select(*landing_columns(service), *([] if order is None else ["_order"]))


def month_of_row(service: str) -> Column:
    """'YYYY-MM' of the pick-up, or of the drop-off when the pick-up is missing."""
    pickup, dropoff = TIME_COLUMNS[service]
    return F.date_format(F.coalesce(F.col(pickup), F.col(dropoff)).cast("date"), "yyyy-MM")


def backfill_rows(stamped: DataFrame, order: Column | None = None) -> DataFrame:
    """Keep every row of the first file holding each fingerprint (files in ``order``, default by name)."""
    return first_file_rows(stamped, order if order is not None else F.col("filename"))


class LandingTable:
    """An append-only, month-partitioned landing table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, service: str):
        self.spark, self.path, self.service = spark, path, service
        shared_dir(spark)

    @property
    def schema(self) -> T.StructType:
        return T.StructType(landing_schema(self.service).fields + [T.StructField(PARTITION, T.StringType())])

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def ensure(self) -> None:
        """Create the empty table unless it exists; an existing table is kept."""
        if not self.exists():
            empty = self.spark.createDataFrame([], self.schema)
            empty.write.mode("ignore").partitionBy(PARTITION).parquet(self.path)

    def read(self) -> DataFrame:
        """The landing rows with the landing columns (the partition column is storage only)."""
        return self._read_all().select(*landing_columns(self.service))

    def read_since(self, mark) -> DataFrame:
        """Landing rows that may hold pick-ups after ``mark``: the partitions from its month on.

        Rows picked up after ``mark`` sit in the month of their pick-up, so
        earlier months are skipped by partition pruning. All rows when ``mark``
        is None.
        """
        if mark is None:
            return self.read()
        first = F.lit(mark.strftime("%Y-%m"))
        return self._read_all().where(F.col(PARTITION) >= first).select(*landing_columns(self.service))

    def _read_all(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def months_of(self, batch: DataFrame) -> list:
        """The distinct months of a batch: one row per calendar month, a small bounded list."""
        return [r[0] for r in batch.select(month_of_row(self.service)).distinct().collect()]

    def _known(self, months: list) -> DataFrame:
        present = [m for m in months if m is not None]
        cond = F.col(PARTITION).isin(present) if present else F.lit(False)
        if None in months:
            cond = cond | F.col(PARTITION).isNull()
        return self._read_all().where(cond)

    def new_rows(self, batch: DataFrame) -> DataFrame:
        """Batch rows whose fingerprint the table lacks, reading only the batch's months."""
        self.ensure()
        return merge_insert_only(self._known(self.months_of(batch)), batch)

    def append(self, batch: DataFrame, order: Column | None = None) -> int:
        """Insert-only merge of a stamped batch; returns the number of rows inserted.

        With ``order`` the batch is merged as if file by file in that order: of
        each fingerprint only the first file's rows are inserted. Without it the
        batch counts as one file. The batch's months (a short list) select the
        partitions whose fingerprints are read, and the rows are shuffled once,
        into contiguous (month, fingerprint) slices: a month lands as a few
        large files, not one per task. The insert counts its rows while writing.
        """
        dated = batch.withColumn(PARTITION, month_of_row(self.service))
        known = self._known(self.months_of(batch)) if self.exists() else self.spark.createDataFrame([], self.schema)
        fresh = merge_files(known, dated, PARTITION, F.lit(1) if order is None else order)
        seen = Observation("landing_insert")
        # The count sits above the exchange so the range sampling pass does not count rows twice.
        counted = fresh.select(*self.schema.fieldNames()).observe(seen, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("append").partitionBy(PARTITION).parquet(self.path)
        self.ensure()
        return int(seen.get.get("rows", 0))


def stamp_delivered(rows: DataFrame, service: str) -> DataFrame:
    """Landing columns of delivered files' rows, and ``_order``, in which the files are merged: by month, then path."""
    return stamp_batch(rows, service, order=F.struct(delivered.month_key_of(F.col("path")), F.col("path")))


def ingest_delivered(spark: SparkSession, lines: DataFrame, service: str, landing: LandingTable,
                     paths: list[str] | None = None, fail_on_invalid: bool = True) -> DataFrame:
    """Validate, stamp and merge delivered files of one service into its landing table.

    Every column of every line of the selected files is checked before anything
    is written. Invalid files are rejected whole; with ``fail_on_invalid`` any
    invalid file stops the load before writing. Files are merged in month, then
    path, order, so one run equals loading the files one by one in that order.
    Returns the per-file validation report.
    """
    landing.ensure()
    selected = lines if paths is None else lines.where(F.col("path").isin(paths))
    selected = selected.where(delivered.service_of(F.col("path")) == F.lit(service))
    report, rows = delivered.checked_rows(selected, service, run_dir(spark, "parsed"))
    invalid = report.where(~F.col("valid")).select("path", "first_bad_line").collect()
    if invalid and fail_on_invalid:
        raise delivered.InvalidFile(
            "invalid file(s), nothing loaded: " + ", ".join(f"{r[0]} (line {r[1]})" for r in invalid)
        )
    landing.append(stamp_delivered(rows, service), order=F.col("_order"))
    return report


def ingest_month(spark: SparkSession, root: str, service: str, year: int, month: int,
                 landing: LandingTable) -> DataFrame:
    """Ingest one service-month's delivered files (every delivery folder, plain or gzip) from ``root``.

    The files are picked by name, validated whole, stamped and merged
    insert-only; a rerun adds nothing. Returns the per-file validation report.
    """
    name = f"{service}_tripdata_{year:04d}-{month:02d}.csv*"
    lines = delivered.read_delivered_lines(spark, root, name).checkpoint(eager=True)
    return ingest_delivered(spark, lines, service, landing)
