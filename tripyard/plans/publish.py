"""The warehouse under names: raw feeds, models and test report as tables and views of the session's catalog.

``register_feeds`` names the raw Parquet tables, and ``publish_warehouse`` builds every model from them into one schema:
the staged feeds as views, which store no rows and always show the current feeds, the lookups and other models as
tables. Each table keeps its definition from run to run; a run writes its rows to new files and then points the table at
them, so readers see either the old rows or the new ones.

After the models the declared data tests run on the named relations. Their report is a table as well, with the run's
status in every row, so a scheduler or a later job can read by name whether the run passed (``require_passed``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.contracts import require_contract
from tripyard.plans import quality, warehouse
from tripyard.schemas import FACT_CONTRACT, STAGED_GREEN_COLUMNS, STAGED_YELLOW_COLUMNS
from tripyard.sources.tables import scan_source, table_path
from tripyard.sources.writers import create_view, external_table, reload_table

FEEDS = ("green_trips", "yellow_trips", "fhv_trips", "taxi_zones", "payment_types")
LOOKUPS = ("taxi_zones", "payment_types")
STAGED = ("stage_green", "stage_yellow", "stage_fhv")
MODELS = ("trips_unioned", "trips_clean", "dim_zones", "fact_trips", "dim_vendors", "monthly_zone_revenue")
REPORT = "data_test_report"


def register_feeds(spark: SparkSession, root: str, schema: str) -> None:
    """Name the raw tables below a data root, such as ``schema.green_trips``; their files stay where they are."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name in FEEDS:
        external_table(spark, f"{schema}.{name}", table_path(root, name))


def _whole(column: str) -> str:
    """A whole number; any other text stops the query that reads it."""
    return (f"CASE WHEN {column} IS NOT NULL AND TRY_CAST({column} AS INT) IS NULL "
            f"THEN RAISE_ERROR('cannot cast {column} to int: ' || {column}) ELSE TRY_CAST({column} AS INT) END")


def _whole_or_null(column: str) -> str:
    """A whole number with white space around it allowed; any other text reads as NULL."""
    text = f"BTRIM(CAST({column} AS STRING), ' \\t\\n\\r\\f\\u000B')"
    return f"CASE WHEN {text} RLIKE '^[+-]?[0-9]+$' THEN TRY_CAST({text} AS INT) END"


def _staged_trips(feed: str, prefix: str, columns: list[str], lenient: tuple[str, ...]) -> str:
    """The staging statement of a taxi feed: what ``staging.stage_green`` and ``stage_yellow`` return, as SQL text."""
    raw = {
        "vendor_id": "VendorID", "rate_code_id": "RatecodeID", "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID", "pickup_datetime": f"{prefix}_pickup_datetime",
        "dropoff_datetime": f"{prefix}_dropoff_datetime",
    }
    as_given = {"pickup_datetime", "dropoff_datetime", "store_and_fwd_flag"}
    whole = {"vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id", "passenger_count", "trip_type",
             "payment_type"}
    selected = []
    for name in columns:
        column = raw.get(name, name)
        if name in lenient:
            column = _whole_or_null(column)
        elif name in whole:
            column = _whole(column)
        elif name not in as_given:
            column = f"CAST({column} AS DECIMAL(18,3))"
        selected.append(f"{column} AS {name}")
    return f"SELECT {', '.join(selected)} FROM {feed} WHERE VendorID IS NOT NULL"


def staging_statements(feeds: str) -> dict[str, str]:
    """The statement of each staging view over the feeds named in schema ``feeds``."""
    return {
        "stage_green": _staged_trips(
            f"{feeds}.green_trips", "lpep", STAGED_GREEN_COLUMNS, ("rate_code_id", "trip_type", "payment_type")
        ),
        "stage_yellow": _staged_trips(f"{feeds}.yellow_trips", "tpep", STAGED_YELLOW_COLUMNS, ()),
        "stage_fhv": (
            "SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime, "
            "PUlocationID AS pickup_location_id, DOlocationID AS dropoff_location_id, SR_Flag AS sr_flag, "
            f"Affiliated_base_number AS affiliated_base_number FROM {feeds}.fhv_trips WHERE dispatching_base_num IS NOT NULL"
        ),
    }


def publish_warehouse(spark: SparkSession, feeds: str, schema: str, out_dir: str) -> DataFrame:
    """Build the warehouse from the feeds named in ``feeds`` into the relations of ``schema`` and list these.

    Table rows go below ``out_dir``, a folder of this run. The fact is written only if its columns match the declared
    contract; otherwise the run stops there and its named table keeps its rows. Failing data tests remove nothing: they
    are counted in the returned rows and make their ``run_status`` 'failed'. Returns one row per relation: its kind, its
    rows when read by name, how many rules test it and how many of these fail.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")

    def publish(name: str, rows: DataFrame) -> DataFrame:
        return reload_table(rows, f"{schema}.{name}", f"{out_dir}/{name}")

    t = {name: publish(name, scan_source(spark, feeds, name)) for name in LOOKUPS}
    for name, statement in staging_statements(feeds).items():
        t[name] = create_view(spark, f"{schema}.{name}", statement)
    t["trips_unioned"] = publish("trips_unioned", warehouse.trips_unioned(t["stage_green"], t["stage_yellow"]))
    t["trips_clean"] = publish("trips_clean", warehouse.trips_clean(t["trips_unioned"], t["payment_types"], by_time=True))
    t["dim_zones"] = publish("dim_zones", warehouse.dim_zones(t["taxi_zones"]))
    fact = warehouse.fact_trips(t["trips_clean"], t["dim_zones"])
    require_contract(fact, FACT_CONTRACT)
    # The clean trips are stored in slices by pick-up time. Sorted files let queries on a period skip what they do not need.
    t["fact_trips"] = publish("fact_trips", fact.sortWithinPartitions("pickup_datetime"))
    t["dim_vendors"] = publish("dim_vendors", warehouse.dim_vendors(t["fact_trips"]))
    t["monthly_zone_revenue"] = publish("monthly_zone_revenue", warehouse.monthly_zone_revenue(t["fact_trips"]))
    report = quality.with_run_status(quality.check_suite(spark, t))
    report = reload_table(report, f"{schema}.{REPORT}", f"{out_dir}/{REPORT}")
    return published(spark, schema, report)


def published(spark: SparkSession, schema: str, report: DataFrame) -> DataFrame:
    """One row per relation of a published warehouse, read by name, with what the test report says of it."""
    names = [*LOOKUPS, *STAGED, *MODELS]
    counts = None
    for name in names:
        kind = "view" if spark.catalog.getTable(f"{schema}.{name}").tableType == "VIEW" else "table"
        rows = spark.table(f"{schema}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "row_count"
        )
        counts = rows if counts is None else counts.unionByName(rows)
    rules = report.groupBy(F.col("table_name").alias("relation")).agg(
        F.count(F.lit(1)).alias("rules"), F.count_if(F.col("status") == "fail").alias("failed_rules")
    )
    status = report.agg(F.max("run_status")).first()[0]
    return counts.join(rules, "relation", "left").select(
        "relation", "kind", "row_count", F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules"),
        F.coalesce("failed_rules", F.lit(0)).cast("bigint").alias("failed_rules"), F.lit(status).alias("run_status"),
    )


def require_passed(spark: SparkSession, schema: str) -> None:
    """Raise ``DataTestFailure`` if the last published run of ``schema`` failed a data test."""
    quality.assert_suite_passes(spark.table(f"{schema}.{REPORT}"))
