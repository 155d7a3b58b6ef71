"""Streaming ingest of monthly files as they arrive in a folder.

Both streams use the file source, whose checkpoint records every processed
file, so a restart reads only files that arrived since. Each micro-batch is
merged insert-only into the landing table, which makes a replayed batch add
nothing. No watermark is used: backfilled months may arrive at any time.

* ``start_csv_ingest``: delivered CSV files (plain or gzip). Each batch's files
  are numbered line by line, validated whole, invalid files rejected, and the
  rows of the first file holding each fingerprint kept (files in month, then
  path, order) before the merge.
* ``start_parquet_ingest``: typed Parquet trip files carrying ``filename``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.plans import landing
from tripyard.schemas import RAW_BY_SERVICE
from tripyard.session import run_dir
from tripyard.sources import delivered

log = logging.getLogger(__name__)


def csv_batch_merger(table: landing.LandingTable, service: str, prefix: str):
    """The ``foreachBatch`` function of the CSV stream."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = delivered.number_lines(batch, prefix).checkpoint(eager=True)
        report, rows = delivered.checked_rows(lines, service, run_dir(table.spark, "parsed"))
        for row in report.where(~F.col("valid")).collect():
            log.warning("batch %d: rejected %s, first bad line %s", batch_id, row["path"], row["first_bad_line"])
        table.append(landing.stamp_delivered(rows, service), order=F.col("_order"))

    return merge


def start_csv_ingest(spark: SparkSession, folder: str, service: str, table: landing.LandingTable,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream the service's delivered CSV files below ``folder`` into ``table``."""
    prefix = delivered.qualified_prefix(spark, folder)
    stream = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"{service}_tripdata_*.csv*").option("lineSep", "\n")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.col("value").alias("line"),
        )
    )
    writer = stream.writeStream.foreachBatch(csv_batch_merger(table, service, prefix)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def parquet_batch_merger(table: landing.LandingTable, service: str):
    """The ``foreachBatch`` function of the Parquet stream."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.append(landing.stamp_batch(batch, service), order=F.col("filename"))

    return merge


def start_parquet_ingest(spark: SparkSession, folder: str, service: str, table: landing.LandingTable,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream typed Parquet trip files (raw columns plus ``filename``) below ``folder`` into ``table``."""
    schema = T.StructType(RAW_BY_SERVICE[service].fields + [T.StructField("filename", T.StringType())])
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    writer = stream.writeStream.foreachBatch(parquet_batch_merger(table, service)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
