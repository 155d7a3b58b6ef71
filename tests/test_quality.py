"""The declared data tests and the suite."""

from __future__ import annotations

from tripyard.plans import build, jobs, quality
from tripyard.session import run_dir


def test_suite_reports_34_rules_and_the_expected_failures(spark, sf001):
    report = jobs.check_suite(spark, sf001).collect()
    assert len(report) == 34
    failed = {(r["table_name"], r["test"], r["columns"]) for r in report if r["status"] == "fail"}
    assert {
        ("fact_trips", "relationships", "pickup_location_id"),
        ("fact_trips", "relationships", "dropoff_location_id"),
        ("fact_trips", "accepted_values", "payment_type"),
    } <= failed
    by_rule = {(r["table_name"], r["test"], r["columns"]): r["failures"] for r in report}
    assert by_rule[("fact_trips", "accepted_values", "payment_type")] == 2
    assert by_rule[("fact_trips", "unique", "trip_id")] == 0
    assert by_rule[("monthly_zone_revenue", "unique_combination", "pickup_zone,revenue_month,service_type")] == 0
    fact = jobs.fact_trips(spark, sf001)
    null_pickups = fact.where("pickup_datetime is null").count()
    assert by_rule[("fact_trips", "not_null", "pickup_datetime")] == null_pickups
    orphans = jobs.check_relationships(spark, sf001).groupBy("column_name").sum("n").collect()
    for name, n in orphans:
        assert by_rule[("fact_trips", "relationships", name)] == n


def test_suite_failure_raises(spark, sf0001):
    result = jobs.warehouse_build_result(spark, sf0001)
    assert result.status == "failed"
    try:
        quality.assert_suite_passes(result.report)
        raise AssertionError("expected a failure")
    except quality.DataTestFailure as exc:
        assert len(exc.failed) >= 3


def test_freshness_rates_each_feed(spark, sf0001):
    got = {r["source"]: r["status"] for r in jobs.source_freshness(spark, sf0001).collect()}
    assert set(got) == {"green", "yellow", "fhv"}
    assert set(got.values()) <= {"pass", "warn", "error"}


def test_approx_distinct_within_bound(spark, sf001):
    from pyspark.sql import functions as F

    from tripyard.sources.tables import read_table

    est = jobs.approx_distinct_pickup_locations(spark, sf001).first()["estimate"]
    exact = read_table(spark, sf001, "yellow_trips").agg(F.count_distinct("PULocationID")).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_the_status_of_a_build_outlasts_it(spark, sf0001):
    out = run_dir(spark, "judged-build")
    result = build.build_warehouse(spark, jobs.raw_feeds(spark, sf0001), out)
    stored = spark.read.parquet(f"{out}/data_test_report")
    assert build.run_status(spark, out) == result.status == "failed"
    assert stored.count() == 34 and stored.where("status = 'fail'").count() == len(result.failed)
