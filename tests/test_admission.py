"""Ordered admission against a row-by-row sequential replay."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetwise.operators import admission as ops
from fleetwise.operators import reconcile
from fleetwise.operators.intervals import day_blocks, top_level
from fleetwise.plans import admission
from fleetwise.schema import SCHEMAS
from tests import models

COLUMNS = {
    "admit_assignments": ["seq", "bid", "plate", "accepted", "reason"],
    "admit_hires": ["seq", "bid", "eid", "accepted", "reason"],
    "admit_handovers": ["seq", "bid", "eid", "accepted", "reason"],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_matches_sequential_replay(spark, data_dir, name, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    df = getattr(admission, name)(spark, root, out=str(tmp_path / name))
    got = sorted(tuple(r) for r in df.select(*COLUMNS[name]).collect())
    assert got == sorted(getattr(models, name)(root))
    accepted = spark.read.parquet(str(tmp_path / name / "accepted")).count()
    rejected = spark.read.parquet(str(tmp_path / name / "rejected")).count()
    assert accepted == sum(1 for r in got if r[-2]) and rejected == sum(1 for r in got if not r[-2])


def _tables(spark, **rows):
    return {n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in SCHEMAS if n != "admin_calls"}


def test_chain_keeps_first_and_third(spark):
    # made-up bookings, hires and card values for the test
    d = dt.date
    t0 = dt.datetime(2025, 1, 1)
    hires = [
        (1, 7, d(2025, 1, 1), d(2025, 1, 5), "c", t0),
        (2, 7, d(2025, 1, 5), d(2025, 1, 9), "c", t0 + dt.timedelta(hours=1)),
        (3, 7, d(2025, 1, 9), d(2025, 1, 12), "c", t0 + dt.timedelta(hours=2)),
    ]
    bookings = [(b, d(2025, 1, 1), 20, "e", "c", d(2024, 12, 1), "B", "M", 1, t0) for b in (1, 2, 3)]
    t = _tables(spark, hires=hires, bookings=bookings, assigns=[(b, "P", t0) for b in (1, 2, 3)], drivers=[(7, "L")])
    out = {r["bid"]: (r["accepted"], r["reason"]) for r in ops.admit_hires(t).collect()}
    assert out == {1: (True, None), 2: (False, "driver_double_booking"), 3: (True, None)}


def test_repeated_assignment_reports_car_clash(spark):
    # made-up rows for the test
    d = dt.date
    t0 = dt.datetime(2025, 1, 1)
    bookings = [(1, d(2025, 2, 1), 3, "e", "c", d(2025, 1, 1), "B", "M", 5, t0)]
    cars = [("P1", "red", 2020, "B", "M", 5)]
    assigns = [(1, "P1", t0), (1, "P1", t0)]
    t = _tables(spark, bookings=bookings, car_details=cars, assigns=assigns)
    out = Counter((r["accepted"], r["reason"]) for r in ops.admit_assignments(t).collect())
    assert out == Counter({(True, None): 1, (False, "car_double_booking"): 1})


def test_reconcile_counts_copies(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = admission.reconcile_unordered(spark, root).collect()
    admitted = [r for r in models.admit_assignments(root) if r[3]]
    stored = models.read(root, "assigns")
    assert sum(r["copies"] for r in rows if r["side"] == "left_only") == len(stored) - len(admitted)
    assert not [r for r in rows if r["side"] == "right_only"]


def test_each_side_of_a_comparison_is_shuffled_once(spark):
    left, right = (spark.createDataFrame(rows, "a long, b string") for rows in ([(1, "x")] * 3 + [(2, None)], [(1, "x"), (2, None), (3, "y"), (3, "y")]))
    out = reconcile.compare_unordered(left, right, ["a", "b"])
    assert sorted(map(tuple, out.collect())) == [("left_only", 1, "x", 2), ("right_only", 3, "y", 2)]
    assert out._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


def test_copies_of_a_row_are_not_compared_with_each_other(spark):
    # made-up assignments for the test: one delivered 2,000 times, and a later clash with it
    rows = [(i, 1 if i else 2, "P", dt.date(2025, 2, 1), dt.date(2025, 2, 3), i != 0) for i in range(2001)]
    rows.append((3000, 3, "P", dt.date(2025, 2, 3), dt.date(2025, 2, 4), True))
    df = spark.createDataFrame(rows, "seq long, bid long, plate string, sdate date, edate date, eligible boolean")
    admitted, late = ops.admitted_on_resource(df, "plate", "sdate", "edate", "share_day")
    assert [r["seq"] for r in admitted.collect()] == [1]
    assert {r["seq"] for r in late.collect()} == {*range(2, 2001), 3000}


def _replayed(rows):
    """Seqs that get in when rows (seq, bid, plate, first day, last day) are taken one at a time."""
    taken, bids, kept = {}, set(), []
    for seq, bid, plate, start, end in sorted(rows):
        if bid not in bids and all(end < s or e < start for s, e in taken.get(plate, [])):
            taken.setdefault(plate, []).append((start, end))
            bids.add(bid)
            kept.append(seq)
    return kept


def _admitted(spark, rows):
    df = spark.createDataFrame([(*r, True) for r in rows], "seq long, bid long, plate string, sdate date, edate date, eligible boolean")
    return sorted(r["seq"] for r in ops.admitted_on_resource(df, "plate", "sdate", "edate", "share_day")[0].collect())


def test_only_rows_that_clash_are_compared_by_places(spark, monkeypatch):
    # made-up bookings: 200 of one car one after another, two that overlap, and one bid on two cars
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(n)
    rows = [(i, i, "P", day(3 * i), day(3 * i + 2)) for i in range(200)]
    rows += [(300, 300, "Q", day(0), day(40)), (301, 301, "Q", day(40), day(41)), (302, 302, "R", day(0), day(1)), (303, 302, "S", day(0), day(1))]
    compared, replay = set(), ops.admit_by_places

    def recorded(places, place):
        compared.update(r["seq"] for r in places.select("seq").distinct().collect())
        return replay(places, place)

    monkeypatch.setattr(ops, "admit_by_places", recorded)
    assert _admitted(spark, rows) == _replayed(rows)
    assert compared == {300, 301, 302, 303}


def test_ten_thousand_bookings_of_one_car_in_one_week(spark):
    # made-up bookings, all different, that nearly all clash with each other
    rng = random.Random(1)
    monday, rows = dt.date(2025, 3, 3), []
    for seq in range(10_000):
        start = rng.randrange(7)
        rows.append((seq, seq + 50_000, "P", monday + dt.timedelta(start), monday + dt.timedelta(rng.randrange(start, 7))))
    assert _admitted(spark, rows) == _replayed(rows)


@pytest.mark.parametrize("longest", [3, 40, 5000])
def test_periods_of_any_length_and_bids_on_several_cars(spark, longest):
    # made-up bookings; few bids, so that many rows share one
    rng, rows = random.Random(longest), []
    for seq in range(400):
        start = dt.date(1969, 6, 1) + dt.timedelta(rng.randrange(3 * longest))
        rows.append((seq, rng.randrange(300), rng.choice("PQR"), start, start + dt.timedelta(rng.randrange(rng.choice([2, longest])))))
    assert _admitted(spark, rows) == _replayed(rows)


def test_a_long_period_has_few_blocks(spark):
    df = spark.sql("SELECT DATE'2015-01-02' AS a, DATE'2025-01-05' AS b")
    assert df.select(F.size(day_blocks("a", "b", top_level(df, "a", "b")))).first()[0] < 50
