"""Jobs applying logged admin calls: onboarding staff and cars, settling returns.

Each job appends the rows it adds to the tables they belong to, in the folder
``into``; where none is given, the stored tables are first copied to a fresh
folder. It also writes one decision per call (accepted, or the reason it was
rejected) to ``out``, and returns the added rows.

A run that was stopped is finished by starting it again with the same ``out``:
its decisions stand, and only rows that are not in their tables yet are appended.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators import onboarding
from fleetwise.schema import KEYS, SCHEMAS
from fleetwise.session import new_output_dir
from fleetwise.sources.tables import append_table, load_tables, read_if_written, read_table, table_path


def _added(
    spark: SparkSession, root: str, out: str, into: str | None, judge: Callable[[], tuple[DataFrame, DataFrame]], names: list[str]
) -> DataFrame:
    """The rows that the calls add, judged once for each ``out``; copies the named tables if there is no ``into``."""
    if read_if_written(spark, f"{out}/judged") is None:
        added, decisions = judge()
        added.write.mode("overwrite").parquet(f"{out}/added")
        decisions.write.mode("overwrite").parquet(f"{out}/decisions")
        if into is None:
            for name in names:
                read_table(spark, root, name).write.mode("overwrite").parquet(table_path(f"{out}/tables", name))
        # written last: nothing is appended before everything above is complete
        spark.range(1).select(F.current_timestamp().alias("at")).write.mode("overwrite").parquet(f"{out}/judged")
    return spark.read.parquet(f"{out}/added")


def _append(spark: SparkSession, out: str, into: str | None, rows: dict[str, DataFrame]) -> None:
    """Append rows with each table's own columns to that table, but for those that it holds already."""
    folder = into or f"{out}/tables"
    for name, new in rows.items():
        columns = SCHEMAS[name].fieldNames()
        new = new.select(*columns)
        held = read_table(spark, folder, name).join(new.select(*KEYS[name]), KEYS[name], "left_semi").alias("held")
        same = reduce(and_, [F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in columns])
        append_table(new.alias("new").join(held, same, "left_anti"), table_path(folder, name))


def onboard_staff(spark: SparkSession, root: str, out: str | None = None, into: str | None = None) -> DataFrame:
    tables = load_tables(spark, root, ["admin_calls", "employees", "drivers", "locations"])
    out = out or new_output_dir(spark, "onboard_staff")
    added = _added(spark, root, out, into, lambda: onboarding.onboard_staff(tables), ["employees", "drivers"])
    _append(spark, out, into, {"employees": added, "drivers": added.where("pdvl IS NOT NULL")})
    return added


def onboard_fleet(spark: SparkSession, root: str, out: str | None = None, into: str | None = None) -> DataFrame:
    tables = load_tables(spark, root, ["admin_calls", "car_models", "car_details", "locations"])
    out = out or new_output_dir(spark, "onboard_fleet")
    added = _added(spark, root, out, into, lambda: onboarding.onboard_fleet(tables), ["car_models", "car_details"])
    models = added.dropDuplicates(["brand", "model"])
    _append(spark, out, into, {"car_models": models, "car_details": added.where("plate IS NOT NULL")})
    return added


def settle_returns(spark: SparkSession, root: str, out: str | None = None, into: str | None = None) -> DataFrame:
    """Returns are logged at the time of the call that recorded them."""
    tables = load_tables(spark, root, ["admin_calls", "bookings", "car_models", "handover", "car_returns", "employees"])
    out = out or new_output_dir(spark, "settle_returns")
    added = _added(spark, root, out, into, lambda: onboarding.settle_returns(tables), ["car_returns"])
    called = tables["admin_calls"].groupBy("call_id").agg(F.min("called_at").alias("logged_at"))
    _append(spark, out, into, {"car_returns": added.join(called, "call_id")})
    return added
