"""Declared-constraint audits over the stored rental tables.

Parquet tables cannot enforce NOT NULL, CHECK, PRIMARY KEY, UNIQUE or FOREIGN
KEY constraints, so these audits report the rows that break them as
(table_name, rule, row_key) violations. An empty result means clean data.

Each audit is one scan per table: null and row checks are evaluated as an
array of rule names per row and exploded, keys are counted with a grouped
aggregate (combined map-side), and links are left-anti joins against the
parent's distinct key values.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.keys import VIOLATION_COLUMNS, row_key
from fleetwise.functions.periods import as_date
from fleetwise.schema import FOREIGN_KEYS, KEYS, PHONE_MAX, PHONE_MIN, RENTAL_TABLES, UNIQUE, required_columns

AS_OF = dt.date(2027, 1, 1)
# Tables that stay small however many cars are rented; many rows link to one of theirs.
SMALL_TABLES = {"locations", "car_models"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rules_exploded(df: DataFrame, name: str, rules: list[Column]) -> DataFrame:
    """One violation per (row, rule) for the rule names that evaluate non-null."""
    found = F.array_compact(F.array(*rules))
    return (
        df.select(F.lit(name).alias("table_name"), row_key(name).alias("row_key"), found.alias("_rules"))
        .where(F.size("_rules") > 0)
        .select("table_name", F.explode("_rules").alias("rule"), "row_key")
        .select(*VIOLATION_COLUMNS)
    )


def audit_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows leaving a required column empty, as 'not_null:<column>'."""
    frames = []
    for name in RENTAL_TABLES:
        rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in required_columns(name)]
        frames.append(_rules_exploded(tables[name], name, rules))
    return _union(frames).distinct()


def _phone_ok(c: str) -> Column:
    return F.col(c).between(PHONE_MIN, PHONE_MAX)


def row_checks(as_of=AS_OF) -> dict[str, list[tuple[str, Column]]]:
    """The declared row checks per table, as (name, predicate); null passes."""
    return {
        "renters": [("dob_before_now", F.col("dob") < as_date(as_of)), ("phone_range", _phone_ok("phone"))],
        "employees": [("ephone_range", _phone_ok("ephone"))],
        "car_models": [
            ("capacity_positive", F.col("capacity") > 0),
            ("deposit_positive", F.col("deposit") > 0),
            ("daily_positive", F.col("daily") > 0),
        ],
        "car_details": [("pyear_after_1900", F.col("pyear") > 1900)],
        "bookings": [("days_positive", F.col("days") > 0), ("booked_before_start", F.col("bdate") < F.col("sdate"))],
        "car_returns": [("card_for_charge", (F.col("cost") <= 0) | F.col("ccnum").isNotNull())],
        "hires": [("dates_ordered", F.col("todate") >= F.col("fromdate"))],
    }


def audit_row_checks(tables: dict[str, DataFrame], as_of=AS_OF) -> DataFrame:
    """Rows failing a declared check, as 'check:<name>'; undecidable checks pass."""
    frames = []
    for name, checks in row_checks(as_of).items():
        rules = [F.when(~F.coalesce(pred, F.lit(True)), F.lit(f"check:{rule}")) for rule, pred in checks]
        frames.append(_rules_exploded(tables[name], name, rules))
    return _union(frames).distinct()


def _dealt(df: DataFrame, keys: list[str]) -> DataFrame:
    """df dealt by its keys to as many tasks as the session shuffles into.

    Keys compress to a small part of their size in memory. Left to itself, Spark merges
    tasks by compressed size, which can give one task most keys of a table to sort.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, or with a null part, as 'primary_key'."""
    frames = []
    for name in RENTAL_TABLES:
        keys = KEYS[name]
        rows = tables[name] if name in SMALL_TABLES else _dealt(tables[name].select(*keys), keys)
        counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        bad = counted.where((F.col("_n") > 1) | any_null)
        frames.append(bad.select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), row_key(name).alias("row_key")))
    return _union(frames).distinct()


def audit_unique_names(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows sharing a non-null office name or driver licence, as 'unique:<column>'."""
    frames = []
    for name, column in UNIQUE:
        df = tables[name]
        shared = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1).select(column)
        hit = df.join(shared, column, "left_semi")
        frames.append(hit.select(F.lit(name).alias("table_name"), F.lit(f"unique:{column}").alias("rule"), row_key(name).alias("row_key")))
    return _union(frames).distinct()


def orphans(child: DataFrame, child_cols: list[str], parent: DataFrame, parent_cols: list[str], few_parents: bool = False) -> DataFrame:
    """Child rows whose link columns are all non-null and match no parent row.

    With ``few_parents``, many child rows may share a parent, so they aren't dealt by it.
    """
    rows, keys = child.dropna(subset=child_cols), parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)])
    if few_parents:
        return rows.join(keys.distinct(), child_cols, "left_anti")
    return _dealt(rows, child_cols).join(_dealt(keys, child_cols), child_cols, "left_anti")


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose link finds no parent row, as 'foreign_key:<columns>'."""
    frames = []
    for child, cols, parent, pcols in FOREIGN_KEYS:
        rows = tables[child].select(*dict.fromkeys([*KEYS[child], *cols]))
        bad = orphans(rows, cols, tables[parent], pcols, few_parents=parent in SMALL_TABLES)
        rule = "foreign_key:" + ",".join(cols)
        frames.append(bad.select(F.lit(child).alias("table_name"), F.lit(rule).alias("rule"), row_key(child).alias("row_key")))
    return _union(frames).distinct()


def audit_constraints(tables: dict[str, DataFrame], as_of=AS_OF) -> DataFrame:
    """All declared-constraint violations as one distinct list."""
    parts = [
        audit_not_null(tables),
        audit_row_checks(tables, as_of),
        audit_primary_keys(tables),
        audit_unique_names(tables),
        audit_foreign_keys(tables),
    ]
    return _union(parts).distinct()
