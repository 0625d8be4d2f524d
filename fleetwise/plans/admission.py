"""Admission jobs: replay stored lifecycle rows in arrival order into empty tables.

Each job writes the admitted rows as the new table and the rejected rows with
their reason, both under a fresh folder in the shared work folder, and
returns the full decision list (one row per input row) read back from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators import admission, reconcile
from fleetwise.session import new_output_dir
from fleetwise.sources.tables import load_tables


def write_decisions(decisions: DataFrame, columns: list[str], out: str) -> DataFrame:
    """Writes admitted rows (``columns``) and rejected rows with reason; returns all decisions.

    The admitted rows go to ``out/accepted``, the new table; the rejected
    rows with their reason to ``out/rejected``.
    """
    decisions.write.mode("overwrite").parquet(f"{out}/decisions")
    spark = decisions.sparkSession
    saved = spark.read.parquet(f"{out}/decisions")
    saved.where(F.col("accepted")).select(*columns).write.mode("overwrite").parquet(f"{out}/accepted")
    saved.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{out}/rejected")
    return saved


def admit_assignments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tables = load_tables(spark, root, ["assigns", "bookings", "car_details"])
    out = out or new_output_dir(spark, "admit_assignments")
    decided = admission.admit_assignments(tables).drop("sdate", "edate")
    return write_decisions(decided, ["bid", "plate", "logged_at"], out)


def admit_handovers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tables = load_tables(spark, root, ["handover", "bookings", "employees", "assigns"])
    out = out or new_output_dir(spark, "admit_handovers")
    return write_decisions(admission.admit_handovers(tables), ["bid", "eid", "logged_at"], out)


def admit_hires(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tables = load_tables(spark, root, ["hires", "bookings", "assigns", "drivers"])
    out = out or new_output_dir(spark, "admit_hires")
    decided = write_decisions(admission.admit_hires(tables), ["bid", "eid", "fromdate", "todate", "ccnum", "logged_at"], out)
    return decided.select("seq", "bid", "eid", "fromdate", "todate", "accepted", "reason")


def reconcile_unordered(spark: SparkSession, root: str) -> DataFrame:
    """Stored assignments against those the ordered replay admits, as multisets."""
    tables = load_tables(spark, root, ["assigns", "bookings", "car_details"])
    admitted = admission.admit_assignments(tables).where(F.col("accepted"))
    cols = ["bid", "plate", "logged_at"]
    return reconcile.compare_unordered(tables["assigns"].select(*cols), admitted.select(*cols), cols)
