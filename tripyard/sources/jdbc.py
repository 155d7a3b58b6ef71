"""Export to a relational database over JDBC.

``jdbc_replace`` creates (or replaces) the table from the frame's schema;
``jdbc_append`` inserts rows in JDBC batches, every partition in parallel. A
rerun of the append inserts the rows again: the database table has no key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_replace(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace ``table`` with ``df``."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def jdbc_append(df: DataFrame, url: str, table: str, batch: int = 100_000, properties: dict | None = None) -> None:
    """Append ``df`` to ``table`` in insert batches of ``batch`` rows."""
    df.write.option("batchsize", batch).jdbc(url, table, mode="append", properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a table back; zone-less timestamps stay zone-less."""
    return spark.read.option("preferTimestampNTZ", "true").jdbc(url, table, properties=properties or {})


def export_table(df: DataFrame, url: str, table: str, batch: int = 100_000, properties: dict | None = None) -> None:
    """Create the table from the frame's schema (replacing it), then append all rows in batches."""
    jdbc_replace(df.limit(0), url, table, properties)
    jdbc_append(df, url, table, batch, properties)
