"""Ingest raw tables: keep current, valid, unambiguous rows; quarantine the rest.

Every rule is a column expression or a left join against a parent's distinct
keys, evaluated in one pass per table. A row's broken rules are collected in
an array, so the valid rows are those whose array is empty and the
quarantine lists every rule a row breaks. Text comparisons are exact: nothing
is trimmed or case-folded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.links import flag_linked
from fleetwise.functions.periods import as_date
from fleetwise.functions.versions import latest_version
from fleetwise.schema import PHONE_MAX, PHONE_MIN, SCHEMAS

AS_OF = dt.date(2027, 1, 1)


def _rules(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names of the checks that are broken (true); null counts as not broken."""
    return F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in checks]))


def _not_null(columns: list[str]) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in columns]


def _repeated_key(df: DataFrame, key: list[str], flag: str) -> DataFrame:
    """Adds ``flag``: true when the key is held by two or more distinct rows."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)
    return df.join(counts.withColumn(flag, F.lit(True)), key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def judge_bookings(tables: dict[str, DataFrame]) -> DataFrame:
    """Current bookings, each with ``rules``: the rules it breaks (empty when valid)."""
    return judge_current_bookings(latest_version(tables["bookings"], ["bid"]), tables)


def judge_current_bookings(current: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Bookings that are already one row per bid, each with ``rules``."""
    df = flag_linked(current, ["email"], tables["renters"], ["email"], "_email_ok")
    df = flag_linked(df, ["zip"], tables["locations"], ["zip"], "_zip_ok")
    df = flag_linked(df, ["brand", "model"], tables["car_models"], ["brand", "model"], "_model_ok")
    required = ["bid", "sdate", "days", "email", "ccnum", "bdate", "brand", "model", "zip"]
    checks = _not_null(required) + [
        ("check:days_positive", F.col("days") <= 0),
        ("check:booked_before_start", F.col("bdate") >= F.col("sdate")),
        ("foreign_key:email", F.col("email").isNotNull() & ~F.col("_email_ok")),
        ("foreign_key:zip", F.col("zip").isNotNull() & ~F.col("_zip_ok")),
        ("foreign_key:brand,model", F.col("brand").isNotNull() & F.col("model").isNotNull() & ~F.col("_model_ok")),
    ]
    return df.select(*SCHEMAS["bookings"].fieldNames(), _rules(checks).alias("rules"))


def judge_renters(tables: dict[str, DataFrame], as_of=AS_OF) -> DataFrame:
    """Distinct renter rows with ``rules``; an email held by different rows is ambiguous."""
    df = _repeated_key(tables["renters"].distinct(), ["email"], "_ambiguous")
    checks = _not_null(["email", "dob", "address", "fsname", "lsname"]) + [
        ("ambiguous_email", F.col("email").isNotNull() & F.col("_ambiguous")),
        ("check:dob_before_as_of", F.col("dob") >= as_date(as_of)),
        ("check:phone_range", ~F.col("phone").between(PHONE_MIN, PHONE_MAX)),
    ]
    return df.select(*SCHEMAS["renters"].fieldNames(), _rules(checks).alias("rules"))


def judge_models(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct catalogue rows with ``rules``."""
    columns = SCHEMAS["car_models"].fieldNames()
    df = _repeated_key(tables["car_models"].distinct(), ["brand", "model"], "_repeated")
    checks = _not_null(columns) + [
        ("primary_key", F.col("_repeated")),
        ("check:capacity_positive", F.col("capacity") <= 0),
        ("check:deposit_positive", F.col("deposit") <= 0),
        ("check:daily_positive", F.col("daily") <= 0),
    ]
    return df.select(*columns, _rules(checks).alias("rules"))


def judge_cars(tables: dict[str, DataFrame], models: DataFrame) -> DataFrame:
    """Distinct cars with the capacity and prices of their valid model, and ``rules``.

    A car is valid when its plate is held by one distinct row, its columns
    are filled (pyear may be null), pyear is after 1900, its office exists
    and its model is one of ``models``, the valid ones.
    """
    df = _repeated_key(tables["car_details"].distinct(), ["plate"], "_repeated")
    df = flag_linked(df, ["zip"], tables["locations"], ["zip"], "_zip_ok")
    df = df.join(models.withColumn("_model_ok", F.lit(True)), ["brand", "model"], "left")
    checks = _not_null(["plate", "color", "brand", "model", "zip"]) + [
        ("primary_key", F.col("plate").isNotNull() & F.col("_repeated")),
        ("check:pyear_after_1900", F.col("pyear") <= 1900),
        ("foreign_key:zip", F.col("zip").isNotNull() & ~F.col("_zip_ok")),
        ("invalid_model", F.col("brand").isNotNull() & F.col("model").isNotNull() & F.col("_model_ok").isNull()),
    ]
    return df.select(*SCHEMAS["car_details"].fieldNames(), "capacity", "deposit", "daily", _rules(checks).alias("rules"))


def judge_employees(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct employee rows with ``rules``."""
    df = _repeated_key(tables["employees"].distinct(), ["eid"], "_repeated")
    df = flag_linked(df, ["zip"], tables["locations"], ["zip"], "_zip_ok")
    checks = _not_null(["eid", "ename", "zip"]) + [
        ("primary_key", F.col("eid").isNotNull() & F.col("_repeated")),
        ("check:ephone_range", ~F.col("ephone").between(PHONE_MIN, PHONE_MAX)),
        ("foreign_key:zip", F.col("zip").isNotNull() & ~F.col("_zip_ok")),
    ]
    return df.select(*SCHEMAS["employees"].fieldNames(), _rules(checks).alias("rules"))


def judge_drivers(tables: dict[str, DataFrame], employees: DataFrame) -> DataFrame:
    """Distinct driver rows with ``rules``; employees are the valid ones."""
    drivers = tables["drivers"].distinct()
    d = _repeated_key(drivers.where(F.col("pdvl").isNotNull()), ["pdvl"], "_shared").unionByName(
        drivers.where(F.col("pdvl").isNull()).withColumn("_shared", F.lit(False))
    )
    d = d.join(employees.select("eid").withColumn("_emp_ok", F.lit(True)), "eid", "left")
    checks = _not_null(["eid", "pdvl"]) + [
        ("unique:pdvl", F.col("_shared")),
        ("invalid_employee", F.col("eid").isNotNull() & F.col("_emp_ok").isNull()),
    ]
    return d.select("eid", "pdvl", _rules(checks).alias("rules"))
