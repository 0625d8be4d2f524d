"""Allocation jobs: free cars for pending bookings, first-fit assignment and its shortfall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators import admission, allocation
from fleetwise.session import new_output_dir
from fleetwise.sources.tables import load_tables

TABLES = ["bookings", "assigns", "car_details"]


def available_cars_for_pending(spark: SparkSession, root: str) -> DataFrame:
    return allocation.available_cars(load_tables(spark, root, TABLES))


def auto_assign(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New assignments, written apart and appended to a copy of the assignments table.

    The extended table is a new folder (stored rows plus new rows stamped
    with the run time), so a rerun against it finds nothing left to assign.
    """
    tables = load_tables(spark, root, TABLES)
    out = out or new_output_dir(spark, "auto_assign")
    allocation.auto_assign(tables).write.mode("overwrite").parquet(f"{out}/new")
    new = spark.read.parquet(f"{out}/new")
    stamped = new.select("bid", "plate", F.current_timestamp().alias("logged_at"))
    tables["assigns"].unionByName(stamped).write.mode("overwrite").parquet(f"{out}/assigns")
    return new


def reassign_rejected_cars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Another car for each booking whose assignment breaks a rule and whose keys are still at the office.

    Writes the assignments table with the new cars in place of the old ones to
    ``out/assigns``; bookings left without a car are not in it.
    """
    tables = load_tables(spark, root, [*TABLES, "handover"])
    out = out or new_output_dir(spark, "reassign_rejected_cars")
    decisions = admission.admit_assignments(tables)
    allocation.displaced_bookings(tables, decisions).write.mode("overwrite").parquet(f"{out}/displaced")
    # read back, their size is known, so that Spark need not move the large tables to join them
    displaced = spark.read.parquet(f"{out}/displaced")
    allocation.reassign_cars(tables, displaced, decisions).write.mode("overwrite").parquet(f"{out}/reassigned")
    moved = spark.read.parquet(f"{out}/reassigned")
    kept = tables["assigns"].join(moved, "bid", "left_anti")
    new = moved.where("new_plate IS NOT NULL").select("bid", F.col("new_plate").alias("plate"), F.current_timestamp().alias("logged_at"))
    kept.unionByName(new).write.mode("overwrite").parquet(f"{out}/assigns")
    return moved


def allocation_shortfall(spark: SparkSession, root: str) -> DataFrame:
    tables = load_tables(spark, root, TABLES)
    return allocation.allocation_shortfall(tables, allocation.auto_assign(tables))


AVAILABLE_CARS_FOR_PENDING_SQL = """
WITH cb AS (
  SELECT * FROM (SELECT DISTINCT * FROM bookings)
  QUALIFY row_number() OVER (PARTITION BY bid ORDER BY logged_at DESC) = 1
),
pend AS (
  SELECT * FROM cb WHERE sdate IS NOT NULL
    AND bid NOT IN (SELECT bid FROM assigns WHERE bid IS NOT NULL)
),
cars AS (SELECT DISTINCT plate, brand, model, zip FROM car_details WHERE plate IS NOT NULL),
occ AS (
  SELECT DISTINCT a.plate, c.sdate, c.sdate + (c.days - 1) AS edate
  FROM assigns a JOIN cb c ON a.bid = c.bid
  WHERE c.sdate IS NOT NULL AND c.days >= 1
)
SELECT p.bid, k.plate
FROM pend p JOIN cars k ON p.brand = k.brand AND p.model = k.model AND p.zip = k.zip
WHERE NOT EXISTS (
  SELECT 1 FROM occ o
  WHERE o.plate = k.plate AND p.days >= 1 AND o.sdate <= p.sdate + (p.days - 1) AND p.sdate <= o.edate
)
"""
