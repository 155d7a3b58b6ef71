"""Table sinks: stored tables, views, external tables and laid-out copies.

Every stored table is Parquet. A stored table is read back after writing, which
also cuts the lineage: later steps start from files, not from the whole plan
that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.contracts import require_contract

# Trip ids and fingerprints are digests in hexadecimal, which zstd stores in little more than half the space.
COMPRESSION = "zstd"


def materialize_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def create_view(spark: SparkSession, name: str, statement: str) -> DataFrame:
    """Create or replace a catalog view: the statement under a name, for any later session, with no rows stored."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {statement}")
    return spark.table(name)


def external_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register Parquet files left in place as a catalog table and return it."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def write_partitioned_clustered(df: DataFrame, path: str, ts: str, cluster_by: str,
                                date_column: str = "dropoff_date", spread_by: str | None = None) -> DataFrame:
    """Replace the table at ``path``, partitioned by ``DATE(ts)`` and sorted by ``cluster_by`` inside.

    Rows are range-partitioned on (date, cluster column, ``spread_by``, row
    sequence) so each task writes a contiguous slice: a date's files are few
    and each is ordered by the cluster column. The row sequence (taken right
    above the scan) is the last range key, so even a large group of identical
    rows, or a date and vendor holding a third of the table, is split across
    tasks. NULL dates get a partition of their own.
    """
    dated = df.withColumns({date_column: F.col(ts).cast("date"), "_seq": F.monotonically_increasing_id()})
    keys = [date_column, cluster_by] + ([spread_by] if spread_by else []) + ["_seq"]
    laid_out = dated.repartitionByRange(*keys).sortWithinPartitions(date_column, cluster_by).drop("_seq")
    laid_out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(date_column).parquet(path)
    return df.sparkSession.read.parquet(path)


def reload_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Replace all rows of the named table with ``df``, stored at the new folder ``location``; return the table.

    The first load defines the table by the columns of ``df``. Later loads keep that definition, with its comments and
    properties, and are refused if their columns differ from it. A load writes first and then points the table at its
    files, so a failed load changes nothing and the files of earlier loads stay.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists:
        require_contract(df, spark.table(name).schema)
    df.write.parquet(location)
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet", schema=df.schema)
    return spark.table(name)
