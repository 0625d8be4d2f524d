"""Admin call replays against sequential models, and the all-or-nothing rule."""

import datetime as dt
import decimal
import os

import pytest

from fleetwise.operators import onboarding
from fleetwise.plans import onboarding as jobs
from fleetwise.schema import SCHEMAS
from fleetwise.sources.tables import read_table, table_path
from tests import models


def _norm(r):
    q = decimal.Decimal("0.0001")
    return tuple(v.quantize(q) if isinstance(v, decimal.Decimal) else v for v in r)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["onboard_staff", "onboard_fleet", "settle_returns"])
def test_matches_sequential_model(spark, data_dir, name, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    got = sorted((_norm(tuple(r)) for r in getattr(jobs, name)(spark, root, out=str(tmp_path)).collect()), key=str)
    assert got == sorted((_norm(r) for r in getattr(models, name)(root)), key=str)


def _tables(spark, **rows):
    return {n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in SCHEMAS}


def test_one_bad_row_rejects_whole_call_and_later_call_may_reuse_ids(spark):
    # made-up admin calls for the test
    t0 = dt.datetime(2025, 1, 1)
    bad = (1, t0, "add_employees", ([1, 2], ["a", "b"], [81234567, 5], [10, 10], ["L1", None]), None, None)
    good = (2, t0 + dt.timedelta(hours=1), "add_employees", ([1, 3], ["a", "c"], [None], [10, 10], ["L1"]), None, None)
    again = (3, t0 + dt.timedelta(hours=2), "add_employees", ([3], ["c"], [], [10], []), None, None)
    t = _tables(spark, admin_calls=[bad, good, again], locations=[(10, "x", "y")])
    added, decisions = onboarding.onboard_staff(t)
    assert sorted(tuple(r) for r in added.collect()) == [(2, 1, "a", None, 10, "L1"), (2, 3, "c", None, 10, None)]
    d = {r["call_id"]: (r["accepted"], r["reason"]) for r in decisions.collect()}
    assert d == {1: (False, "check:ephone_range"), 2: (True, None), 3: (False, "taken_by_earlier_call")}


def test_settlement_rounds_half_away_from_zero(spark):
    # made-up bookings, prices, calls and card value for the test
    t0 = dt.datetime(2025, 1, 1)
    d = dt.date
    bookings = [(1, d(2025, 2, 1), 3, "e", "card", d(2025, 1, 1), "B", "M", 10, t0),
                (2, d(2025, 2, 1), 1, "e", None, d(2025, 1, 1), "B", "N", 10, t0)]
    car_models = [("B", "M", 4, decimal.Decimal("10.5"), decimal.Decimal("20")),
                  ("B", "N", 4, decimal.Decimal("30.5"), decimal.Decimal("28"))]
    calls = [(1, t0, "return_car", None, None, (1, 7)), (2, t0, "return_car", None, None, (2, 7)),
             (3, t0 + dt.timedelta(hours=1), "return_car", None, None, (1, 7))]
    t = _tables(spark, bookings=bookings, car_models=car_models, admin_calls=calls, handover=[(1, 7, t0), (2, 7, t0)],
                employees=[(7, "x", None, 10)])
    got = sorted(tuple(r) for r in onboarding.settle_returns(t)[0].collect())
    assert got == [(1, 1, 7, "card", decimal.Decimal("50.0000")), (2, 2, 7, None, decimal.Decimal("-3.0000"))]


def test_accepted_rows_are_appended_to_the_named_tables(spark, data_dir, tmp_path):
    root, into = os.path.join(data_dir, "sf0.001"), str(tmp_path / "tables")
    for name in ("employees", "drivers", "car_models", "car_details", "car_returns"):
        read_table(spark, root, name).write.parquet(table_path(into, name))
    staff = jobs.onboard_staff(spark, root, out=str(tmp_path / "s"), into=into)
    cars = jobs.onboard_fleet(spark, root, out=str(tmp_path / "f"), into=into)
    returns = jobs.settle_returns(spark, root, out=str(tmp_path / "r"), into=into)
    added = {
        "employees": staff.count(),
        "drivers": staff.where("pdvl IS NOT NULL").count(),
        "car_models": cars.select("brand", "model").distinct().count(),
        "car_details": cars.where("plate IS NOT NULL").count(),
        "car_returns": returns.count(),
    }
    for name, new in added.items():
        old = read_table(spark, root, name)
        now = read_table(spark, into, name)
        assert now.count() == old.count() + new and new > 0
        assert old.exceptAll(now).isEmpty()
    assert read_table(spark, into, "car_returns").where("logged_at IS NULL").isEmpty()


def test_run_stopped_between_two_tables_is_finished_by_the_next(spark, data_dir, tmp_path, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    into, whole, out = (str(tmp_path / name) for name in ["tables", "whole", "out"])
    for name in ["employees", "drivers"]:
        read_table(spark, root, name).write.parquet(table_path(into, name))
    append = jobs.append_table

    def stop_at_drivers(rows, path):
        if path == table_path(into, "drivers"):
            raise OSError("stopped")
        append(rows, path)

    monkeypatch.setattr(jobs, "append_table", stop_at_drivers)
    with pytest.raises(OSError):
        jobs.onboard_staff(spark, root, out=out, into=into)
    monkeypatch.setattr(jobs, "append_table", append)
    for _ in range(2):
        jobs.onboard_staff(spark, root, out=out, into=into)
    jobs.onboard_staff(spark, root, out=whole)
    for name in ["employees", "drivers"]:
        rows, expected = (sorted(map(str, read_table(spark, f, name).collect())) for f in [into, f"{whole}/tables"])
        assert rows == expected
