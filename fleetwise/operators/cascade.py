"""Key changes that follow the declared link actions.

A driver row follows its employee: deleting or renumbering an employee
deletes or renumbers the driver row too. Every other link into employees
(handovers, returns, and hires through the driver row) blocks the change.
Blockers are found with semi joins against distinct referencing ids, and the
new tables are built with anti joins and a left join to the id map, so no
table is rewritten row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _blockers(tables: dict[str, DataFrame], ids: DataFrame, col: str) -> DataFrame:
    """ids (one column ``col``) with blocked and has_driver flags."""
    refs = (
        tables["handover"].select(F.col("eid").alias(col))
        .unionByName(tables["car_returns"].select(F.col("eid").alias(col)))
        .dropna().distinct().withColumn("_ref", F.lit(True))
    )
    drivers = tables["drivers"].select(F.col("eid").alias(col)).dropna().distinct().withColumn("has_driver", F.lit(True))
    hired = tables["hires"].select(F.col("eid").alias(col)).dropna().distinct().withColumn("_hired", F.lit(True))
    out = ids.join(refs, col, "left").join(drivers, col, "left").join(hired, col, "left")
    has_driver = F.coalesce(F.col("has_driver"), F.lit(False))
    blocked = F.coalesce(F.col("_ref"), F.lit(False)) | (has_driver & F.coalesce(F.col("_hired"), F.lit(False)))
    return out.select(col, blocked.alias("blocked"), has_driver.alias("has_driver"))


def cascade_delete_employees(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(outcome per requested eid, new employees, new drivers) for staff of unknown offices."""
    zips = tables["locations"].select("zip").dropna().distinct()
    emp = tables["employees"]
    requested = emp.where(F.col("zip").isNotNull()).join(zips, "zip", "left_anti").select("eid").distinct()
    judged = _blockers(tables, requested, "eid")
    outcome = judged.select(
        "eid",
        F.when(F.col("blocked"), F.lit("blocked")).otherwise(F.lit("deleted")).alias("outcome"),
        (~F.col("blocked") & F.col("has_driver")).alias("driver_removed"),
    )
    gone = judged.where(~F.col("blocked")).select("eid")
    return outcome, emp.join(gone, "eid", "left_anti"), tables["drivers"].join(gone, "eid", "left_anti")


def cascade_update_employee_ids(tables: dict[str, DataFrame], zip_code: int, offset: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(outcome per requested change, new employees, new drivers) renumbering one office's staff by ``offset``."""
    emp = tables["employees"]
    requested = emp.where(F.col("zip") == zip_code).select(F.col("eid").alias("old_eid")).distinct()
    judged = _blockers(tables, requested, "old_eid").withColumn("new_eid", F.col("old_eid") + F.lit(offset))
    outcome = judged.select(
        "old_eid",
        "new_eid",
        F.when(F.col("blocked"), F.lit("blocked")).otherwise(F.lit("updated")).alias("outcome"),
        (~F.col("blocked") & F.col("has_driver")).alias("driver_updated"),
    )
    id_map = judged.where(~F.col("blocked")).select(F.col("old_eid").alias("eid"), "new_eid")

    def renumber(df: DataFrame) -> DataFrame:
        return df.join(id_map, "eid", "left").select(
            *[F.coalesce(F.col("new_eid"), F.col("eid")).alias("eid") if c == "eid" else F.col(c) for c in df.columns]
        )

    return outcome, renumber(emp), renumber(tables["drivers"])
