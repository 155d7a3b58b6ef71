"""Data tests of the warehouse.

Each single test returns its violations as a DataFrame; an empty result is a
pass. ``check_suite`` runs all declared rules and returns one row per rule
with its failure count. All not-null and accepted-values rules of a table
share one scan as a conditional aggregate, Catalyst prunes every scan to the
columns the rules read, and the rules' aggregates run as concurrent jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.contracts import require_contract
from tripyard.operators import checked_broadcast


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value occurring more than once, with its row count ``n``."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1)


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Each non-NULL value outside ``values``, with its row count ``n``."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
    return bad.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str, *by: str) -> DataFrame:
    """Each non-NULL foreign key of ``child`` with no row in ``parent``, with its row count ``n`` (per value of ``by``)."""
    keys = checked_broadcast(parent.select(F.col(field).alias("_pk")).distinct())
    orphans = child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_pk"), "left_anti")
    return orphans.groupBy(*by, column).agg(F.count(F.lit(1)).alias("n"))


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each composite key held by more than one row, NULLs grouping together, with its count ``n``."""
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1)


@dataclass(frozen=True)
class Rule:
    """One declared data test: ``test`` is unique, not_null, accepted_values,
    relationships or unique_combination."""

    table: str
    test: str
    columns: tuple[str, ...]
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None


def warehouse_rules() -> list[Rule]:
    """The 34 rules declared for the warehouse tables."""
    services = ("Green", "Yellow")

    def trip_rules(t: str) -> list[Rule]:
        required = ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")
        return [
            Rule(t, "unique", ("trip_id",)),
            *[Rule(t, "not_null", (c,)) for c in required],
            Rule(t, "accepted_values", ("service_type",), services),
        ]

    return [
        Rule("payment_types", "unique", ("payment_type",)),
        Rule("payment_types", "not_null", ("payment_type",)),
        Rule("stage_green", "not_null", ("vendor_id",)),
        Rule("stage_green", "not_null", ("pickup_datetime",)),
        Rule("stage_yellow", "not_null", ("vendor_id",)),
        Rule("stage_yellow", "not_null", ("pickup_datetime",)),
        *trip_rules("trips_clean"),
        Rule("dim_zones", "unique", ("location_id",)),
        Rule("dim_zones", "not_null", ("location_id",)),
        Rule("dim_vendors", "unique", ("vendor_id",)),
        Rule("dim_vendors", "not_null", ("vendor_id",)),
        *trip_rules("fact_trips"),
        Rule("fact_trips", "relationships", ("pickup_location_id",), parent="dim_zones", parent_field="location_id"),
        Rule("fact_trips", "relationships", ("dropoff_location_id",), parent="dim_zones", parent_field="location_id"),
        Rule("fact_trips", "accepted_values", ("payment_type",), (1, 2, 3, 4, 5)),
        Rule("monthly_zone_revenue", "unique_combination", ("pickup_zone", "revenue_month", "service_type")),
        *[Rule("monthly_zone_revenue", "not_null", (c,)) for c in
          ("pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount", "total_monthly_trips")],
        Rule("monthly_zone_revenue", "accepted_values", ("service_type",), services),
    ]


_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("test", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def _row_rules_agg(df: DataFrame, rules: list[tuple[int, Rule]]) -> DataFrame:
    """One aggregate for a table's not-null and accepted-values rules, unpivoted to (idx, failures)."""
    measures = []
    for idx, rule in rules:
        c = F.col(rule.columns[0])
        if rule.test == "not_null":
            m = F.count_if(c.isNull())
        else:
            m = F.count_distinct(F.when(~c.isin(list(rule.values)), c))
        measures.append(m.cast("bigint").alias(f"r{idx}"))
    wide = df.agg(*measures)
    stack = ", ".join(f"{idx}, r{idx}" for idx, _ in rules)
    return wide.selectExpr(f"stack({len(rules)}, {stack}) as (idx, failures)")


def _rule_parts(tables: dict[str, DataFrame], rules: list[Rule]) -> list[DataFrame]:
    """Small aggregates yielding (idx, failures): one per unique, combination or relationship rule,
    and one per table for all of its not-null and accepted-values rules."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, Rule]]] = {}
    for idx, rule in enumerate(rules):
        if rule.test in ("not_null", "accepted_values"):
            by_table.setdefault(rule.table, []).append((idx, rule))
            continue
        df = tables[rule.table]
        if rule.test == "unique":
            count = check_unique(df, rule.columns[0]).agg(F.count(F.lit(1)).alias("failures"))
        elif rule.test == "unique_combination":
            count = check_unique_combination(df, list(rule.columns)).agg(F.count(F.lit(1)).alias("failures"))
        elif rule.test == "relationships":
            orphans = check_relationships(df, rule.columns[0], tables[rule.parent], rule.parent_field)
            count = orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
        else:
            raise ValueError(f"unknown test {rule.test}")
        parts.append(count.select(F.lit(idx).alias("idx"), F.col("failures").cast("bigint")))
    for table, table_rules in by_table.items():
        parts.append(_row_rules_agg(tables[table], table_rules))
    return parts


def check_suite(spark: SparkSession, tables: dict[str, DataFrame], rules: list[Rule] | None = None,
                parallelism: int = 8) -> DataFrame:
    """One row per rule: table_name, test, columns, failures and status ('pass' or 'fail').

    The rules' aggregates run as concurrent Spark jobs; each returns at most a
    few rows, so the report (one row per declared rule) is assembled on the
    driver.
    """
    rules = rules or warehouse_rules()
    parts = _rule_parts(tables, rules)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(parts)))) as pool:
        futures = [pool.submit(p.collect) for p in parts]
        failures = {r["idx"]: r["failures"] for f in futures for r in f.result()}
    rows = []
    for idx, rule in enumerate(rules):
        n = int(failures.get(idx) or 0)
        rows.append((rule.table, rule.test, ",".join(rule.columns), n, "fail" if n > 0 else "pass"))
    return spark.createDataFrame(rows, _REPORT)


class DataTestFailure(RuntimeError):
    """Raised when a data test fails; ``failed`` lists (table, test, columns, failures)."""

    def __init__(self, failed: list[tuple]):
        self.failed = failed
        names = "; ".join(f"{t}.{c} {k}: {n}" for t, k, c, n in failed)
        super().__init__(f"{len(failed)} data test(s) failed: {names}")


def failed_rules(report: DataFrame) -> list[tuple]:
    """The failing rules of a suite report (a bounded list: one row per declared rule)."""
    rows = report.where(F.col("status") == "fail").select("table_name", "test", "columns", "failures").collect()
    return [tuple(r) for r in rows]


def with_run_status(report: DataFrame) -> DataFrame:
    """The report with ``run_status`` in every row: 'failed' if any rule failed, else 'passed'."""
    status = "failed" if failed_rules(report) else "passed"
    return report.withColumn("run_status", F.lit(status))


def assert_suite_passes(report: DataFrame) -> None:
    """Raise ``DataTestFailure`` if any rule of the report failed."""
    failed = failed_rules(report)
    if failed:
        raise DataTestFailure(failed)


def write_with_contract(df: DataFrame, contract: T.StructType, path: str, partition_by: list[str] | None = None,
                        mode: str = "overwrite") -> None:
    """Write ``df`` only if its columns equal ``contract`` by name and type; never cast, drop or pad."""
    require_contract(df, contract)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
