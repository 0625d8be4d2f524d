"""The built database keeps every rule, and holds all rows that it should."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetwise.operators.database import LOAD_ORDER, judge_rows
from fleetwise.plans import audits, database
from fleetwise.schema import SCHEMAS
from fleetwise.sources.tables import read_table
from tests import models
from tests.oracle import assert_same

REPLAYED = {"assigns": models.admit_assignments, "handover": models.admit_handovers, "hires": models.admit_hires}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def built(spark, data_dir, tmp_path_factory, request):
    root, out = os.path.join(data_dir, request.param), str(tmp_path_factory.mktemp("built"))
    return root, out, database.build_rental_database(spark, root, out)


def test_both_audits_find_nothing_in_the_loaded_tables(spark, built):
    root = built[1] + "/database"
    assert all(read_table(spark, root, name).count() > 0 for name in LOAD_ORDER)
    assert audits.audit_constraints(spark, root).collect() == []
    assert audits.audit_business_rules(spark, root).collect() == []


def test_master_tables_match_sql(built):
    root, _, keys = built
    assert_same(keys.where(~F.col("table_name").isin("car_returns", *REPLAYED)), root, database.LOADED_MASTER_TABLES_SQL)


def test_lifecycle_rows_are_those_that_a_replay_accepts(built, tmp_path):
    root, out, keys = built
    for name in [n for n in LOAD_ORDER if n not in REPLAYED]:
        os.symlink(f"{out}/database/{name}.parquet", tmp_path / f"{name}.parquet")
    got = {(r["table_name"], r["row_key"]): r["loaded"] for r in keys.collect()}
    for name, replay in REPLAYED.items():
        link = tmp_path / f"{name}.parquet"
        os.symlink(f"{root}/{name}.parquet", link)
        expected = {}
        for _, bid, _, accepted, _ in replay(str(tmp_path)):
            expected[name, None if bid is None else str(int(bid))] = accepted or expected.get((name, None if bid is None else str(int(bid))), False)
        assert {k: v for k, v in got.items() if k[0] == name} == expected
        link.unlink()
        os.symlink(f"{out}/database/{name}.parquet", link)


def test_every_row_left_out_has_a_reason(spark, built):
    root, out, _ = built
    for name in LOAD_ORDER:
        left_out = spark.read.parquet(f"{out}/left_out/{name}.parquet")
        assert left_out.where("size(reasons) = 0").count() == 0
        if name != "bookings" and name not in REPLAYED:
            assert left_out.count() + read_table(spark, out + "/database", name).count() == read_table(spark, root, name).distinct().count()


def test_a_rerun_gives_the_same_tables(spark, built, tmp_path):
    root, out, _ = built
    database.build_rental_database(spark, root, str(tmp_path))
    for name in LOAD_ORDER:
        first, second = (read_table(spark, f"{o}/database", name) for o in (out, tmp_path))
        assert first.exceptAll(second).count() == 0 == second.exceptAll(first).count()


def test_rows_are_judged_with_one_shuffle(spark):
    # made-up renters: one delivered twice, one email with two addresses
    born = dt.date(1990, 1, 1)
    rows = [("a", born, "Road 1", 80000000, "A", "B")] * 2 + [("b", born, f"Road {i}", 80000000, "A", "B") for i in (1, 2)]
    judged = judge_rows("renters", spark.createDataFrame(rows, SCHEMAS["renters"]), {})
    assert sorted((r["email"], r["reasons"]) for r in judged.collect()) == [("a", []), ("b", ["primary_key"]), ("b", ["primary_key"])]
    plan = judged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 1
