"""The warehouse as named relations: reloads, views, the stored report and the contract (rows made up for the tests)."""

from __future__ import annotations

import pytest

from compare import normalize
from rows import fhv, green, payment_types, ts, yellow, zones
from tripyard.contracts import ContractViolation
from tripyard.plans import jobs, publish, quality, staging, warehouse
from tripyard.session import run_dir


def _register(spark, schema, **feeds):
    """Name small feeds in a schema of their own."""
    tables = {"green_trips": green(spark, []), "yellow_trips": yellow(spark, []), "fhv_trips": fhv(spark, []),
              "taxi_zones": zones(spark), "payment_types": payment_types(spark)} | feeds
    root = run_dir(spark, "feeds")
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    publish.register_feeds(spark, root, schema)


def _publish(spark, schema):
    return publish.publish_warehouse(spark, "made_up_feeds", schema, run_dir(spark, "published"))


def test_a_second_run_leaves_only_its_own_rows(spark):
    _register(spark, "made_up_feeds", yellow_trips=yellow(spark, [{"VendorID": "1"}, {"VendorID": "2"}, {"VendorID": None}]))
    first = {r["relation"]: r for r in _publish(spark, "reloaded").collect()}
    assert first["stage_yellow"]["row_count"] == 2 and first["fact_trips"]["row_count"] == 2
    assert {name for name, row in first.items() if row["kind"] == "view"} == {"stage_green", "stage_yellow", "stage_fhv"}
    spark.sql("ALTER TABLE reloaded.fact_trips SET TBLPROPERTIES ('owner_team' = 'made up')")
    _register(spark, "made_up_feeds", yellow_trips=yellow(spark, [{"VendorID": "4"}]))
    second = {r["relation"]: r["row_count"] for r in _publish(spark, "reloaded").collect()}
    assert second["fact_trips"] == 1 and [r[0] for r in spark.table("reloaded.dim_vendors").collect()] == [4]
    kept = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES reloaded.fact_trips").collect()}
    assert kept["owner_team"] == "made up"


def test_the_run_status_can_be_read_by_name(spark):
    _register(spark, "made_up_feeds", yellow_trips=yellow(spark, [{}]))
    assert {r["run_status"] for r in _publish(spark, "judged").collect()} == {"passed"}
    report = spark.table("judged.data_test_report")
    assert report.count() == 34 and {r[0] for r in report.select("run_status").collect()} == {"passed"}
    publish.require_passed(spark, "judged")
    _register(spark, "made_up_feeds", yellow_trips=yellow(spark, [{"PULocationID": "270"}]))
    rows = {r["relation"]: r for r in _publish(spark, "judged").collect()}
    assert {r["run_status"] for r in rows.values()} == {"failed"} and len(rows) == 11
    assert (rows["fact_trips"]["rules"], rows["fact_trips"]["failed_rules"]) == (10, 1)
    with pytest.raises(quality.DataTestFailure):
        publish.require_passed(spark, "judged")


def test_a_fact_off_contract_keeps_the_named_fact(spark, monkeypatch):
    _register(spark, "made_up_feeds", yellow_trips=yellow(spark, [{}]))
    _publish(spark, "guarded")
    built = warehouse.fact_trips
    monkeypatch.setattr(warehouse, "fact_trips", lambda *tables: built(*tables).drop("pickup_zone"))
    with pytest.raises(ContractViolation):
        _publish(spark, "guarded")
    assert spark.table("guarded.fact_trips").count() == 1 and "pickup_zone" in spark.table("guarded.fact_trips").columns


def test_views_return_what_the_staging_models_return(spark, sf001):
    odd = green(spark, [{"RatecodeID": code, "trip_distance": d} for code, d in
                        (("x", 1.0005), (" 1", None), ("\t2\n", -0.5), ("1.0", 2.0), ("", 1e9), (None, 0.0), ("99999999999", 1.0))])
    _register(spark, "made_up_feeds", green_trips=odd)
    jobs.publish.register_feeds(spark, sf001, "given_feeds")
    models = {"stage_green": staging.stage_green, "stage_yellow": staging.stage_yellow, "stage_fhv": staging.stage_fhv}
    for feeds in ("made_up_feeds", "given_feeds"):
        for name, statement in publish.staging_statements(feeds).items():
            feed = spark.table(f"{feeds}.{name.removeprefix('stage_')}_trips")
            view, model = spark.sql(statement), models[name](feed)
            assert view.dtypes == model.dtypes
            assert normalize(view.collect()) == normalize(model.collect())


def test_views_stop_at_ids_that_are_no_numbers(spark):
    _register(spark, "made_up_feeds", yellow_trips=yellow(spark, [{"PULocationID": "here"}]))
    with pytest.raises(Exception, match="cannot cast PULocationID"):
        spark.sql(publish.staging_statements("made_up_feeds")["stage_yellow"]).collect()


def test_of_equal_dropoffs_the_smallest_trip_is_kept(spark):
    trips = yellow(spark, [{"payment_type": 1}, {"payment_type": None}, {"tpep_dropoff_datetime": ts("2019-01-15 11:00:00")}])
    unioned = warehouse.trips_unioned(staging.stage_green(green(spark, [])), staging.stage_yellow(trips))
    assert [r["payment_type"] for r in warehouse.trips_clean(unioned, payment_types(spark)).collect()] == [0]
