"""Reading delivered CSV files directly.

``scan_csv_typed`` picks one service-month's files by name below a root (in
every delivery folder, gzip or plain), checks every field of every line and
returns the typed rows only if all of them are valid. ``scan_csv_inferred``
lets Spark infer the column types of a file with a header.
``uncompressed_sizes`` measures the decompressed size and line count per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schemas import RAW_BY_SERVICE
from tripyard.session import run_dir
from tripyard.sources import delivered


def monthly_glob(service: str, year: int, month: int) -> str:
    """File-name pattern of one service-month, plain or gzip."""
    return f"{service}_tripdata_{year:04d}-{month:02d}.csv*"


def scan_csv_typed(spark: SparkSession, root: str, service: str, year: int, month: int) -> DataFrame:
    """Typed rows of the month's files; raises ``InvalidFile`` if any line of them is bad."""
    lines = delivered.read_delivered_lines(spark, root, monthly_glob(service, year, month)).checkpoint(eager=True)
    report, rows = delivered.checked_rows(lines, service, run_dir(spark, "parsed"))
    bad = report.where(~F.col("valid")).select("path", "first_bad_line").collect()
    if bad:
        raise delivered.InvalidFile(", ".join(f"{r[0]} (line {r[1]})" for r in bad))
    return rows.select(*RAW_BY_SERVICE[service].fieldNames())


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header, column types inferred from the values."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def uncompressed_sizes(lines: DataFrame) -> DataFrame:
    """Per file: bytes when decompressed (UTF-8 length of each line plus its newline) and line count."""
    return lines.groupBy("path").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
        F.count(F.lit(1)).alias("lines"),
    )
