"""A consistent set of the eleven rental tables, built from raw ones.

Tables load in the order of their links, and each row is judged against what was
loaded before it, so a dropped office also drops its staff, cars and bookings, and
everything that hangs on those. Assignments, handovers and hires are replayed in
arrival order, so they keep the business rules as well.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions.links import flag_linked
from fleetwise.functions.versions import latest_version
from fleetwise.operators import admission
from fleetwise.operators.audits import AS_OF, row_checks
from fleetwise.schema import FOREIGN_KEYS, KEYS, SCHEMAS, UNIQUE, required_columns

LOAD_ORDER = [
    "locations",
    "renters",
    "employees",
    "drivers",
    "car_models",
    "car_details",
    "bookings",
    "assigns",
    "handover",
    "hires",
    "car_returns",
]
REPLAYED = {"assigns": admission.admit_assignments, "handover": admission.admit_handovers, "hires": admission.admit_hires}


def judge_rows(name: str, rows: DataFrame, loaded: dict[str, DataFrame], as_of=AS_OF) -> DataFrame:
    """Distinct rows with ``reasons``: the rules that keep each out of the table, none if it loads.

    Rules are those of the constraint audits, with links taken to the loaded parents. All
    rows that hold one key with different values stay out. Of rows that could load but
    share an office name or a licence, the one with the smallest key does.
    """
    columns, key = SCHEMAS[name].fieldNames(), KEYS[name]
    # dealt out by key once: repeats, the rows of a key and links through the key meet in the same task
    df = rows.select(*columns).repartition(*key).distinct() if name != "bookings" else latest_version(rows, key)
    broken = [(f"not_null:{c}", F.col(c).isNull()) for c in required_columns(name)]
    broken += [(f"check:{rule}", ~passes) for rule, passes in row_checks(as_of).get(name, [])]
    if name != "bookings":
        df = df.withColumn("_held", F.count("*").over(Window.partitionBy(*key)))
        broken.append(("primary_key", reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]) & (F.col("_held") > 1)))
    for child, cols, parent, parent_cols in FOREIGN_KEYS:
        if child == name:
            flag = "_has_" + "_".join(cols)
            df = flag_linked(df, cols, loaded[parent], parent_cols, flag)
            broken.append(("foreign_key:" + ",".join(cols), reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]) & ~F.col(flag)))
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(rule)) for rule, bad in broken]))
    df = df.select(*columns, reasons.alias("reasons"))
    for table, column in UNIQUE:
        if table == name:
            first = df.where((F.size("reasons") == 0) & F.col(column).isNotNull()).groupBy(column).agg(F.min(key[0]).alias("_first"))
            later = (F.size("reasons") == 0) & (F.col(key[0]) != F.col("_first"))
            df = df.join(first, column, "left").withColumn("reasons", F.when(later, F.array(F.lit(f"unique:{column}"))).otherwise(F.col("reasons")))
    return df.select(*columns, "reasons")


def load_database(
    tables: dict[str, DataFrame], save: Callable[[str, DataFrame], tuple[DataFrame, DataFrame]], as_of=AS_OF
) -> DataFrame:
    """Load all tables in order; one row per table and key: table_name, row_key, model, loaded.

    ``save(name, judged)`` writes a table's judged rows and returns the loaded ones and those
    left out, read back, so that later tables are judged against stored rows.
    """
    loaded, keys = {}, []
    for name in LOAD_ORDER:
        if name in REPLAYED:
            judged = REPLAYED[name]({**loaded, name: tables[name]})
            judged = judged.select(*SCHEMAS[name].fieldNames(), F.array_compact(F.array("reason")).alias("reasons"))
        else:
            judged = judge_rows(name, tables[name], loaded, as_of)
        loaded[name], left_out = save(name, judged)
        if name == "bookings":
            loaded["current_bookings"] = loaded[name]  # only current versions load
        missing = left_out.select(*KEYS[name]).distinct()
        if name in REPLAYED:  # elsewhere, no row of a key loads if another stays out
            missing = missing.join(loaded[name], KEYS[name], "left_anti")
        model = F.col("model") if name == "car_models" else F.lit(None).cast("string")
        row_key = F.col(KEYS[name][0]).cast("string")
        for rows, fits in ((loaded[name], True), (missing, False)):
            keys.append(rows.select(F.lit(name).alias("table_name"), row_key.alias("row_key"), model.alias("model"), F.lit(fits).alias("loaded")))
    return reduce(DataFrame.unionByName, keys)
