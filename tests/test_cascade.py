"""Cascading staff deletes and renumbering on made-up rows."""

import datetime as dt

from fleetwise.operators import cascade
from fleetwise.schema import SCHEMAS


def _tables(spark, **rows):
    return {n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in SCHEMAS}


def _fixture(spark):
    # made-up staff, drivers and lifecycle rows for the test
    t0 = dt.datetime(2025, 1, 1)
    d = dt.date(2025, 1, 1)
    employees = [(1, "a", None, 99), (2, "b", None, 99), (3, "c", None, 99), (4, "d", None, 10), (1, "a", None, 99)]
    drivers = [(2, "L2"), (3, "L3")]
    return _tables(
        spark, employees=employees, drivers=drivers, locations=[(10, "x", "y")],
        hires=[(50, 3, d, d, "c", t0)], handover=[(51, 4, t0)],
    )


def test_delete_cascades_to_driver_unless_referenced(spark):
    outcome, employees, drivers = cascade.cascade_delete_employees(_fixture(spark))
    assert sorted(tuple(r) for r in outcome.collect()) == [(1, "deleted", False), (2, "deleted", True), (3, "blocked", False)]
    assert sorted(r["eid"] for r in employees.collect()) == [3, 4]
    assert [tuple(r) for r in drivers.collect()] == [(3, "L3")]


def test_renumber_carries_into_drivers(spark):
    outcome, employees, drivers = cascade.cascade_update_employee_ids(_fixture(spark), 99, 1000)
    assert sorted(tuple(r) for r in outcome.collect()) == [
        (1, 1001, "updated", False), (2, 1002, "updated", True), (3, 1003, "blocked", False)
    ]
    assert sorted(r["eid"] for r in employees.collect()) == [3, 4, 1001, 1001, 1002]
    assert sorted(tuple(r) for r in drivers.collect()) == [(3, "L3"), (1002, "L2")]
