"""The booking ledger, and repair of text that misses its parent row by case or spaces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.versions import current_bookings, model_prices
from fleetwise.operators.revenue import HIRE_RATE
from fleetwise.schema import TOTAL


def rental_ledger(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per booking with its price, car, handover, return, driver hire and furthest stage.

    Nothing is validated: a step counts as reached if it is recorded, with or
    without the steps before it. Lifecycle tables hold one row per bid and
    copies of it, so they are reduced on bid, which also places them for the join.
    """
    steps = {
        "assigns": {"plate": F.col("plate")},
        "handover": {"handover_eid": F.col("eid")},
        "car_returns": {"return_eid": F.col("eid"), "cost": F.col("cost")},
        "hires": {"driver_eid": F.col("eid"), "hire_days": F.datediff("todate", "fromdate") + 1},
    }
    out = current_bookings(tables["bookings"], ["zip", "email", "brand", "model", "sdate", "days"])
    prices = model_prices(tables["car_models"]).select("brand", "model", "daily")
    out = out.join(prices, ["brand", "model"], "left")
    for name, columns in steps.items():
        rows = tables[name].dropDuplicates(["bid"])
        rows = rows.select("bid", F.lit(True).alias(f"in_{name}"), *[c.alias(n) for n, c in columns.items()])
        out = out.join(rows, "bid", "left")
    stage = (
        F.when(F.col("in_car_returns"), "returned")
        .when(F.col("in_handover"), "handed_over")
        .when(F.col("in_assigns"), "assigned")
        .otherwise("booked")
    )
    return out.select(
        "bid", "zip", "email", "brand", "model", "sdate", "days",
        (F.col("daily") * F.col("days")).cast(TOTAL).alias("rent"),
        "plate", "handover_eid", "return_eid", "cost", "driver_eid", "hire_days",
        (F.col("hire_days") * HIRE_RATE).cast(TOTAL).alias("hire_income"),
        stage.alias("stage"),
    )


def _plain(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def _broken_link(rows: DataFrame, columns: list[str], parent: DataFrame) -> DataFrame:
    """Rows whose non-null columns equal no parent row, with the parent values alike but for case and outer spaces."""
    values = parent.select(*columns).dropna().distinct()
    keys = [f"plain_{c}" for c in columns]
    alike = (
        values.select(F.array(*columns).alias("parent"), *[_plain(c).alias(k) for c, k in zip(columns, keys)])
        .groupBy(*keys)
        .agg(F.count("*").alias("n_matches"), F.min("parent").alias("parent"))
    )
    broken = rows.select("bid", *columns).dropna(subset=columns).join(values, columns, "left_anti")
    return (
        broken.withColumns({k: _plain(c) for c, k in zip(columns, keys)})
        .join(alike, keys, "left")
        .select(
            "bid",
            F.array(*columns).alias("stored"),
            F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
            F.when(F.col("n_matches") == 1, F.col("parent")).alias("repaired"),
        )
    )


#: link -> (table that holds it, its columns, parent table)
TEXT_LINKS = {
    "email": ("bookings", ["email"], "renters"),
    "model": ("bookings", ["brand", "model"], "car_models"),
    "plate": ("assigns", ["plate"], "car_details"),
}


def broken_text_links(tables: dict[str, DataFrame]) -> DataFrame:
    """Every broken link by text, with its stored and repaired values as arrays.

    A link can be repaired when exactly one parent value is alike; otherwise
    repaired is null. bookings are judged in their current versions.
    """
    rows = {
        "bookings": current_bookings(tables["bookings"], ["email", "brand", "model"]),
        "assigns": tables["assigns"].dropDuplicates(["bid"]),
    }
    found = [
        _broken_link(rows[table], columns, tables[parent]).select(
            F.lit(table).alias("table_name"), "bid", F.lit(link).alias("link"), "stored", "n_matches", "repaired"
        )
        for link, (table, columns, parent) in TEXT_LINKS.items()
    ]
    return reduce(DataFrame.unionByName, found)


def repair_rows(rows: DataFrame, links: DataFrame, table: str) -> DataFrame:
    """The table's rows with repaired values in place of stored ones; unbroken links never change."""
    for link, (holder, columns, _) in TEXT_LINKS.items():
        if holder == table:
            fixes = links.where((F.col("link") == link) & F.col("repaired").isNotNull()).select("bid", "repaired")
            values = {c: F.coalesce(F.get("repaired", F.lit(i)), F.col(c)) for i, c in enumerate(columns)}
            rows = rows.join(fixes, "bid", "left").withColumns(values).drop("repaired")
    return rows
