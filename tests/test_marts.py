"""Edge cases of the further marts, on small hand-made fact rows (made up for the tests)."""

from __future__ import annotations

import decimal

from pyspark.sql import types as T

from rows import ts
from tripyard.plans import marts

FACT_SLICE = T.StructType([
    T.StructField("service_type", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("total_amount", T.DecimalType(18, 3)),
])


def _d(text: str | None) -> decimal.Decimal | None:
    return None if text is None else decimal.Decimal(text)


def test_quarterly_growth_needs_the_year_just_before(spark):
    rows = [
        ("Green", ts("2019-02-01 08:00:00"), _d("100.000")),
        ("Green", ts("2019-03-31 23:59:59"), _d("50.000")),
        ("Green", ts("2020-01-10 09:00:00"), _d("300.000")),
        # Q2 2018 and Q2 2020 are two years apart: no earlier revenue for 2020.
        ("Green", ts("2018-05-05 12:00:00"), _d("40.000")),
        ("Green", ts("2020-06-30 23:00:00"), _d("80.000")),
        # A quarter whose revenue nets to zero gives no growth for the next year.
        ("Yellow", ts("2019-10-01 00:00:00"), _d("10.000")),
        ("Yellow", ts("2019-11-01 00:00:00"), _d("-10.000")),
        ("Yellow", ts("2020-10-02 00:00:00"), _d("25.000")),
        # No pick-up time: no quarter.
        ("Yellow", None, _d("999.000")),
        # A NULL amount still counts as a trip.
        ("Yellow", ts("2020-10-03 00:00:00"), None),
    ]
    out = marts.quarterly_revenue_growth(spark.createDataFrame(rows, FACT_SLICE))
    assert out.columns == ["service_type", "year", "quarter", "trips", "revenue", "prev_year_revenue",
                           "yoy_growth_pct"]
    got = {(r.service_type, r.year, r.quarter): r for r in out.collect()}
    assert set(got) == {("Green", 2019, 1), ("Green", 2020, 1), ("Green", 2018, 2), ("Green", 2020, 2),
                        ("Yellow", 2019, 4), ("Yellow", 2020, 4)}
    q1 = got[("Green", 2020, 1)]
    assert (q1.trips, q1.revenue, q1.prev_year_revenue) == (1, decimal.Decimal("300.000"), decimal.Decimal("150.000"))
    assert abs(q1.yoy_growth_pct - 100.0) < 1e-9
    assert got[("Green", 2019, 1)].prev_year_revenue is None
    assert got[("Green", 2020, 2)].prev_year_revenue is None and got[("Green", 2020, 2)].yoy_growth_pct is None
    y = got[("Yellow", 2020, 4)]
    assert (y.trips, y.revenue, y.prev_year_revenue, y.yoy_growth_pct) == (2, decimal.Decimal("25.000"),
                                                                           decimal.Decimal("0.000"), None)
