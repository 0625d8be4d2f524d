"""Plan shape: no nested-loop or cartesian joins, Python only where first-fit needs it,
and results that do not depend on the number of shuffle partitions."""

import importlib
import os
import re

import pytest

MODULES = [
    "fleetwise.plans.revenue", "fleetwise.plans.audits", "fleetwise.plans.reports", "fleetwise.plans.ingest",
    "fleetwise.plans.allocation", "fleetwise.plans.cascade", "fleetwise.plans.sql_functions",
]
# jobs whose plans are built lazily without writing; the writing jobs are covered by their own tests
LAZY = [
    (m, n) for m in MODULES for n in dir(importlib.import_module(m))
    if re.fullmatch(r"[a-z][a-z_0-9]*", n) and isinstance(getattr(importlib.import_module(m), n.upper() + "_SQL", None), str)
    and "out" not in getattr(importlib.import_module(m), n).__code__.co_varnames
]
PYTHON_ALLOWED = {"allocation_shortfall", "auto_assign"}
# SQL-bodied functions bind their arguments as a one-row relation; Spark joins that single row
# (and the single-row totals) with nested loops, which stays one row wide whatever the data size
ONE_ROW_LOOPS = {"sql_compute_revenue", "sql_top_n_location"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", LAZY, ids=[n for _, n in LAZY])
def test_no_nested_loop_or_python(spark, data_dir, module, name):
    df = getattr(importlib.import_module(module), name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "CartesianProduct" not in plan
    if name not in ONE_ROW_LOOPS:
        assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "Python" not in plan and "Pandas" not in plan


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    from fleetwise.operators import admission, allocation
    from fleetwise.sources.tables import load_tables

    root = os.path.join(data_dir, "sf0.001")
    t = load_tables(spark, root, ["assigns", "bookings", "car_details"])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                sorted(tuple(r) for r in admission.admit_assignments(t).collect()),
                sorted(tuple(r) for r in allocation.auto_assign(t).collect()),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
