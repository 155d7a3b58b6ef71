"""Lookup files (seeds) loaded into typed tables.

Lookup text such as ``NA``, ``NV`` or ``N/A`` is a real value (a zone name or
service zone), so only an empty field reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripyard.sources.writers import materialize_table

ZONE_SEED = T.StructType(
    [
        T.StructField("locationid", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)
PAYMENT_SEED = T.StructType(
    [T.StructField("payment_type", T.IntegerType()), T.StructField("description", T.StringType())]
)


def read_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a lookup CSV with a header using a fixed schema; a bad value fails the load."""
    return spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST").csv(path)


def load_seed(spark: SparkSession, path: str, schema: T.StructType, table_path: str) -> DataFrame:
    """Store a lookup CSV as a typed table and return it read back."""
    return materialize_table(read_seed(spark, path, schema), table_path)
