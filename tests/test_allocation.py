"""Allocation: first-fit against a sequential model, and its laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetwise.operators import allocation
from fleetwise.plans import allocation as jobs
from fleetwise.schema import SCHEMAS
from fleetwise.sources.tables import load_tables
from tests import models

TABLES = ["bookings", "assigns", "car_details"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_fit_matches_sequential_model(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    t = load_tables(spark, root, TABLES)
    got = sorted(tuple(r) for r in allocation.auto_assign(t).collect())
    assert got == sorted(models.auto_assign(root))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejected_cars_are_replaced_as_in_sequential_model(spark, data_dir, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    got = sorted(tuple(r) for r in jobs.reassign_rejected_cars(spark, root, out=str(tmp_path)).collect())
    assert got == models.reassign_rejected_cars(root)
    assert all(new is None or new != old for _, old, _, new in got)
    stored = {r["bid"]: r["plate"] for r in spark.read.parquet(str(tmp_path / "assigns")).collect()}
    assert all(stored.get(bid) == new for bid, _, _, new in got)


def test_shortfall_and_assignments_cover_pending_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = load_tables(spark, root, TABLES)
    new = allocation.auto_assign(t)
    short = allocation.allocation_shortfall(t, new)
    bids = [r[0] for r in new.select("bid").collect()] + [r[0] for r in short.select("bid").collect()]
    assert sorted(bids) == sorted(int(b["bid"]) for b in models.pending(root))


def test_rerun_after_append_adds_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = load_tables(spark, root, TABLES)
    new = allocation.auto_assign(t)
    again = dict(t, assigns=t["assigns"].unionByName(new.withColumn("logged_at", F.current_timestamp())))
    assert allocation.auto_assign(again).isEmpty()


def _tables(spark, **rows):
    return {n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in TABLES}


def test_earlier_pick_blocks_later_and_binary_plate_order(spark):
    # made-up bookings and cars for the test
    d = dt.date
    t0 = dt.datetime(2025, 1, 1)
    bookings = [
        (1, d(2025, 3, 1), 5, "e", "c", d(2025, 1, 1), "B", "M", 9, t0),
        (2, d(2025, 3, 3), 2, "e", "c", d(2025, 1, 1), "B", "M", 9, t0),
        (3, d(2025, 3, 6), 1, "e", "c", d(2025, 1, 1), "B", "M", 9, t0),
        (4, d(2025, 3, 1), 30, "e", "c", d(2025, 1, 1), "B", "M", 9, t0),
        (5, d(2025, 3, 2), 0, "e", "c", d(2025, 1, 1), "B", "M", 9, t0),
    ]
    cars = [("plate2", "red", 2020, "B", "M", 9), ("Plate3", "red", 2020, "B", "M", 9), ("plate10", "red", 2020, "B", "M", 9)]
    t = _tables(spark, bookings=bookings, car_details=cars)
    got = dict(tuple(r) for r in allocation.auto_assign(t).collect())
    assert got == {1: "Plate3", 2: "plate10", 3: "Plate3", 4: "plate2", 5: "Plate3"}


def test_displaced_bookings_are_told_by_the_decisions_alone(spark):
    # made-up decisions: one booking with two refused rows, one kept after all, one handed over, one without a start day
    day = dt.date(2025, 1, 1)
    rows = [
        (1, 1, "P", day, False, "assigned_model"), (2, 1, "Q", day, False, "assigned_location"), (3, 2, "P", day, True, None),
        (4, 2, "P", day, False, "primary_key"), (5, 3, "P", day, False, "assigned_model"), (6, 4, "P", None, False, "assigned_model"),
    ]
    decisions = spark.createDataFrame(rows, "seq long, bid long, plate string, sdate date, accepted boolean, reason string")
    handover = spark.createDataFrame([(3,)], "bid long")
    assert [tuple(r) for r in allocation.displaced_bookings({"handover": handover}, decisions).collect()] == [(1, "P", "assigned_model")]
