"""Travel times, demand and data quality on hand-made trips."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from rows import fhv, green, payment_types, ts, yellow, zones
from tripyard.plans import incremental, profiles, staging, warehouse


def _clean(spark, yellow_rows, green_rows=()):
    return incremental.clean_trips_from(green(spark, list(green_rows)), yellow(spark, yellow_rows), payment_types(spark))


def _fhv(spark, rows):
    return staging.stage_fhv(fhv(spark, [("B00001", p, d, start, end, None, None) for p, d, start, end in rows]))


def test_travel_times_equal_sorted_positions(spark):
    pick = random.Random(8)
    start = dt.datetime(2019, 5, 1, 12, 0, 30)
    trips = [(start, start + dt.timedelta(seconds=pick.choice([20, 45, pick.randint(1, 9000)])), pick.choice([56, 57, 1]),
              pick.choice([103, 104])) for _ in range(400)]
    odd = [(start, start, 1, 103), (start, None, 1, 103), (None, start, 1, 103), (start, start + dt.timedelta(1), 270, 103),
           (start, start + dt.timedelta(1), None, 103)]
    zones_dim = warehouse.dim_zones(zones(spark))
    taxi = _clean(spark, [{"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + dt.timedelta(minutes=7),
                           "PULocationID": "1", "DOLocationID": "103"}])
    names = {56: "Zone 56", 57: "Zone 56", 1: "Zone 1"}
    minutes = defaultdict(list)
    for begun, ended, zone, _ in trips:
        if ended > begun:
            minutes[names[zone]].append((ended.replace(second=0) - begun.replace(second=0)).seconds // 60)

    def at(values, share):
        place = share * (len(values) - 1)
        low = int(place)
        return values[low] + (place - low) * (values[min(low + 1, len(values) - 1)] - values[low])

    expected = {("Zone 1", "Zone 103", "Yellow"): (1, 7.0, 7.0)}
    for zone, values in minutes.items():
        values.sort()
        expected[zone, "Zone 103", "FHV"] = (len(values), round(at(values, 0.5), 9), round(at(values, 0.9), 9))
    found = profiles.zone_travel_times(taxi, _fhv(spark, trips + odd), zones_dim).collect()
    assert {tuple(r[:3]): (r[3], round(r[4], 9), round(r[5], 9)) for r in found} == expected


def test_every_hour_of_the_week_has_a_row(spark):
    monday = ts("2019-01-07 08:30:00")
    taxi = _clean(
        spark, [{"tpep_pickup_datetime": monday, "PULocationID": "74"}, {"tpep_pickup_datetime": ts("2019-02-01 00:00:00")}],
        [{"lpep_pickup_datetime": monday, "PULocationID": "74"}],
    )
    cars = _fhv(spark, [(monday + dt.timedelta(weeks=1), None, 74, None)] * 2 + [(monday, None, None, 1), (monday, None, 270, 1)])
    rows = profiles.zone_demand_profile(
        taxi, cars, warehouse.dim_zones(zones(spark)), dt.date(2019, 1, 1), dt.date(2019, 2, 1)
    ).collect()
    assert len(rows) == 265 * 168 == len({(r["location_id"], r["weekday"], r["hour"]) for r in rows})
    busy = [r for r in rows if r["avg_pickups"]]
    assert [tuple(r) for r in busy] == [(74, "Zone 74", 1, 8, 1, 1, 2, 1.0)]  # four pick-ups on four Mondays


def test_dates_per_weekday():
    for first, days in ((dt.date(2019, 1, 1), 731), (dt.date(2020, 2, 29), 3), (dt.date(2020, 2, 29), 0)):
        dates = [first + dt.timedelta(i) for i in range(days)]
        expected = [sum(day.weekday() == weekday for day in dates) for weekday in range(7)]
        assert profiles.dates_per_weekday(first, first + dt.timedelta(days)) == expected


def test_removed_rows_are_told_apart(spark):
    trips = [{}, {}, {}, {"tip_amount": 9.0}, {"VendorID": None}, {"VendorID": "2", "tpep_pickup_datetime": None}]
    trips += [{"VendorID": "4", "PULocationID": "270", "trip_distance": 0.0, "total_amount": -13.3,
               "tpep_dropoff_datetime": ts("2019-01-15 10:00:00")}]
    trips += [{"VendorID": "5", "PULocationID": None, "total_amount": None, "tpep_dropoff_datetime": None, "trip_distance": None}]
    raw, none = yellow(spark, trips), green(spark, [])
    unioned = warehouse.trips_unioned(staging.stage_green(none), staging.stage_yellow(raw))
    rows = profiles.trips_data_quality(none, raw, unioned, warehouse.dim_zones(zones(spark))).collect()
    found = {r["pickup_month"]: r.asDict() for r in rows}
    assert set(found) == {None, dt.date(2019, 1, 1)}
    january = list(found[dt.date(2019, 1, 1)].values())[2:]
    # raw; no vendor, exact repeats, key collisions, clean; not after pick-up, no distance, negative, zone, sum
    assert january == [7, 1, 2, 1, 3, 1, 1, 1, 2, 2]
    assert list(found[None].values())[2:] == [1, 0, 0, 0, 1, 0, 0, 0, 0, 0]
