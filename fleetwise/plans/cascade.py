"""Cascading delete and renumbering of staff, writing new employees and drivers tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwise.operators import cascade
from fleetwise.session import new_output_dir
from fleetwise.sources.tables import load_tables

TABLES = ["employees", "drivers", "locations", "handover", "car_returns", "hires"]
AIRPORT_ZIP = 10001
ID_OFFSET = 1_000_000_000_000


def _save(spark: SparkSession, outcome: DataFrame, employees: DataFrame, drivers: DataFrame, out: str) -> DataFrame:
    outcome.write.mode("overwrite").parquet(f"{out}/outcome")
    employees.write.mode("overwrite").parquet(f"{out}/employees")
    drivers.write.mode("overwrite").parquet(f"{out}/drivers")
    return spark.read.parquet(f"{out}/outcome")


def cascade_delete_employees(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "cascade_delete_employees")
    return _save(spark, *cascade.cascade_delete_employees(load_tables(spark, root, TABLES)), out)


def cascade_update_employee_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "cascade_update_employee_ids")
    tables = load_tables(spark, root, TABLES)
    return _save(spark, *cascade.cascade_update_employee_ids(tables, AIRPORT_ZIP, ID_OFFSET), out)


_BLOCK = """
  e.eid IN (SELECT eid FROM handover WHERE eid IS NOT NULL)
  OR e.eid IN (SELECT eid FROM car_returns WHERE eid IS NOT NULL)
  OR (e.eid IN (SELECT eid FROM drivers WHERE eid IS NOT NULL) AND e.eid IN (SELECT eid FROM hires WHERE eid IS NOT NULL))
"""

CASCADE_DELETE_EMPLOYEES_SQL = f"""
WITH e AS (
  SELECT DISTINCT eid FROM employees
  WHERE zip IS NOT NULL AND zip NOT IN (SELECT zip FROM locations WHERE zip IS NOT NULL)
)
SELECT e.eid,
  CASE WHEN {_BLOCK} THEN 'blocked' ELSE 'deleted' END AS outcome,
  (NOT ({_BLOCK}) AND e.eid IN (SELECT eid FROM drivers WHERE eid IS NOT NULL)) AS driver_removed
FROM e
"""

CASCADE_UPDATE_EMPLOYEE_IDS_SQL = f"""
WITH e AS (SELECT DISTINCT eid FROM employees WHERE zip = {AIRPORT_ZIP})
SELECT e.eid AS old_eid, e.eid + {ID_OFFSET} AS new_eid,
  CASE WHEN {_BLOCK} THEN 'blocked' ELSE 'updated' END AS outcome,
  (NOT ({_BLOCK}) AND e.eid IN (SELECT eid FROM drivers WHERE eid IS NOT NULL)) AS driver_updated
FROM e
"""
