"""The pickup forecast is nearer to what came than the office's mean, and never looks ahead."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetwise.functions.versions import current_bookings
from fleetwise.operators import demand
from fleetwise.schema import SCHEMAS
from fleetwise.sources.tables import load_tables

START = dt.date(2026, 4, 1)


def test_nearer_than_the_mean_and_blind_to_later_rows(spark, sf001):
    t = load_tables(spark, sf001, ["bookings", "locations"])
    forecast = {(r["zip"], r["day"]): r for r in demand.forecast_pickups(t, START).collect()}
    zips = {r["zip"] for r in t["locations"].where("zip IS NOT NULL").collect()}
    assert len(forecast) == 28 * len(zips)
    earlier = dict(t, bookings=t["bookings"].where("logged_at < TIMESTAMP '2026-04-01 00:00:00Z'"))
    assert {(r["zip"], r["day"]): r for r in demand.forecast_pickups(earlier, START).collect()} == forecast

    starts = lambda bookings, lo, hi: current_bookings(bookings).where(F.col("sdate").between(F.lit(lo), F.lit(hi)))
    came = starts(t["bookings"], START, START + dt.timedelta(27)).groupBy("zip", "sdate").count().collect()
    came = {(r["zip"], r["sdate"]): r["count"] for r in came}
    year = starts(earlier["bookings"], START - dt.timedelta(364), START - dt.timedelta(1)).groupBy("zip").count().collect()
    mean = {r["zip"]: r["count"] / 364 for r in year}
    error = sum((came.get(k, 0) - r["expected"]) ** 2 for k, r in forecast.items())
    assert error <= 0.8 * sum((came.get(k, 0) - mean.get(k[0], 0)) ** 2 for k in forecast)
    total = sum(came.get(k, 0) for k in forecast)
    assert abs(sum(r["expected"] for r in forecast.values()) - total) <= 0.15 * total


def test_share_made_late_is_added(spark):
    # bookings made up for the test: of two past rentals one was made a day ahead, one ten days ahead
    def booked(bid, sdate, ahead):
        return (bid, sdate, 2, "e", "c", sdate, "B", "M", 9, dt.datetime.combine(sdate - dt.timedelta(ahead), dt.time(12)))

    rows = [booked(1, dt.date(2026, 3, 1), 1), booked(2, dt.date(2026, 3, 20), 10), booked(3, dt.date(2026, 4, 2), 5)]
    t = {
        "bookings": spark.createDataFrame(rows, SCHEMAS["bookings"]),
        "locations": spark.createDataFrame([(9, "a", "b"), (8, "c", "d")], SCHEMAS["locations"]),
    }
    got = {(r["zip"], r["day"].day): (r["booked"], r["expected"]) for r in demand.forecast_pickups(t, START, history=100).collect()}
    expected = {1: (0, 0.0), 2: (1, 1.01), 3: (0, 0.01), 11: (0, 0.02), 28: (0, 0.02)}
    for day, (booked_so_far, coming) in expected.items():
        assert got[9, day] == (booked_so_far, pytest.approx(coming))
        assert got[8, day] == (0, 0.0)
    none = dict(t, bookings=t["bookings"].limit(0))
    assert {r["expected"] for r in demand.forecast_pickups(none, START).collect()} == {0.0}
