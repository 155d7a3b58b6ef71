"""Reading the raw tables.

Each raw table is a Parquet file or folder named after the table below a data
root. Reads are lazy: Catalyst prunes the columns and pushes filters into the
scan of whatever the plan built on top actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of raw table ``name`` below the data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from the data root."""
    return spark.read.parquet(table_path(root, name))


def scan_source(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read a named raw table registered in the catalog, such as ``raw.green_trips``."""
    return spark.table(f"{namespace}.{name}")
