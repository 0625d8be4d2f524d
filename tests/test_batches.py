"""Daily all-or-nothing admission against a day-by-day sequential model."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetwise.operators import batches as ops
from fleetwise.plans import batches
from fleetwise.schema import SCHEMAS
from tests import models


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_day_by_day_model(spark, data_dir, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    days = batches.admit_batch(spark, root, out=str(tmp_path))
    got = sorted(tuple(r) for r in days.collect())
    assert got == sorted(models.admit_batch(root))
    stored = spark.read.parquet(str(tmp_path / "assigns")).select("day").distinct()
    rejected = days.where(~F.col("accepted")).select("day")
    assert stored.join(rejected, "day", "left_semi").isEmpty()


def test_days_are_utc_in_any_session_time_zone(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Singapore")
    try:
        got = sorted(tuple(r) for r in batches.admit_batch(spark, root, out=str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == sorted(models.admit_batch(root))


def test_only_columns_that_the_rules_read_are_carried(spark, monkeypatch):
    # made-up rows for the test: a day with a good assignment and one with a car of another model
    t0, carried = dt.datetime(2025, 1, 1), []
    pick = ops.current_bookings
    monkeypatch.setattr(ops, "current_bookings", lambda *a: carried.append(pick(*a)) or carried[-1])
    rows = {
        "bookings": [(b, dt.date(2025, 2, b), 1, "r@x", "c", dt.date(2025, 1, 1), "B", "M", 10, t0) for b in (1, 2)],
        "car_details": [("P", "red", 2020, "B", "M", 10), ("Q", "red", 2020, "B", "N", 10)],
        "assigns": [(1, "P", t0), (2, "Q", t0 + dt.timedelta(days=1))],
    }
    tables = {n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in SCHEMAS if n != "admin_calls"}
    got = {r["day"].day: (r["accepted"], r["first_rule"]) for r in ops.admit_batch(tables).collect()}
    assert got == {1: (True, None), 2: (False, "assigned_model")}
    assert not {"email", "ccnum", "bdate"} & {c for df in carried for c in df.columns}
