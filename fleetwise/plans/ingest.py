"""Ingest, merge and CSV jobs.

Each ingest job reads raw tables with their declared schemas and writes every
row once, with the rules it breaks, partitioned by whether it is valid. It
returns the valid rows read back. Reruns on the same input write the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators import ingest
from fleetwise.schema import SCHEMAS
from fleetwise.session import new_output_dir
from fleetwise.sources import csv
from fleetwise.sources.bookings import merge_bookings
from fleetwise.sources.tables import load_tables, read_table


def _save_judged(judged: DataFrame, path: str) -> DataFrame:
    """Write judged rows to the partitions valid=true and valid=false of a table; return the valid ones."""
    marked = judged.withColumn("valid", F.size("rules") == 0)
    marked.write.mode("overwrite").partitionBy("valid").parquet(path)
    return judged.sparkSession.read.schema(marked.schema).parquet(path).where("valid").drop("rules", "valid")


def ingest_bookings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tables = load_tables(spark, root, ["bookings", "renters", "locations", "car_models"])
    out = out or new_output_dir(spark, "ingest_bookings")
    return _save_judged(ingest.judge_bookings(tables), f"{out}/bookings")


def ingest_renters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "ingest_renters")
    return _save_judged(ingest.judge_renters(load_tables(spark, root, ["renters"])), f"{out}/renters")


def ingest_fleet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tables = load_tables(spark, root, ["car_models", "car_details", "locations"])
    out = out or new_output_dir(spark, "ingest_fleet")
    models = _save_judged(ingest.judge_models(tables), f"{out}/car_models")
    return _save_judged(ingest.judge_cars(tables, models), f"{out}/cars")


def ingest_staff(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid employees, each with the licence of their valid driver row, if any."""
    tables = load_tables(spark, root, ["employees", "drivers", "locations"])
    out = out or new_output_dir(spark, "ingest_staff")
    employees = _save_judged(ingest.judge_employees(tables), f"{out}/employees")
    drivers = _save_judged(ingest.judge_drivers(tables, employees), f"{out}/drivers")
    return employees.join(drivers, "eid", "left")


def merge_booking_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the bookings table into the one under ``out``, which a first run creates.

    Only the partitions that hold merged bids are rewritten; merging the same
    rows again, or batches in another order, gives the same table.
    """
    out = out or new_output_dir(spark, "merge_booking_updates")
    merge_bookings(read_table(spark, root, "bookings"), f"{out}/bookings", f"{out}/staging/{uuid.uuid4().hex}")
    return spark.read.schema(SCHEMAS["bookings"]).parquet(f"{out}/bookings").select(*SCHEMAS["bookings"].fieldNames())


def export_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Renters written as CSV with a header, read back with every field as text."""
    out = out or new_output_dir(spark, "export_csv")
    csv.write_csv(read_table(spark, root, "renters"), f"{out}/renters")
    return csv.read_csv_text(spark, f"{out}/renters", SCHEMAS["renters"].fieldNames())


def import_renters_csv(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Renters read from CSV files with the declared types; unparsable lines are written apart."""
    out = out or new_output_dir(spark, "import_csv")
    good, bad = csv.read_csv_typed(spark, path, SCHEMAS["renters"], f"{out}/parsed")
    bad.write.mode("overwrite").parquet(f"{out}/rejected_lines")
    good.write.mode("overwrite").parquet(f"{out}/renters")
    return spark.read.parquet(f"{out}/renters")


# Plain SQL statements of the same results, over views named after the tables.

INGEST_BOOKINGS_SQL = """
WITH cb AS (
  SELECT * FROM (SELECT DISTINCT * FROM bookings)
  QUALIFY row_number() OVER (PARTITION BY bid ORDER BY logged_at DESC) = 1
)
SELECT * FROM cb
WHERE bid IS NOT NULL AND sdate IS NOT NULL AND days IS NOT NULL AND email IS NOT NULL
  AND ccnum IS NOT NULL AND bdate IS NOT NULL AND brand IS NOT NULL AND model IS NOT NULL
  AND zip IS NOT NULL AND days > 0 AND bdate < sdate
  AND email IN (SELECT email FROM renters WHERE email IS NOT NULL)
  AND zip IN (SELECT zip FROM locations WHERE zip IS NOT NULL)
  AND EXISTS (SELECT 1 FROM car_models m WHERE m.brand = cb.brand AND m.model = cb.model)
"""

INGEST_RENTERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM renters),
amb AS (SELECT email FROM d GROUP BY email HAVING count(*) > 1)
SELECT * FROM d
WHERE email IS NOT NULL AND dob IS NOT NULL AND address IS NOT NULL AND fsname IS NOT NULL
  AND lsname IS NOT NULL AND dob < DATE '2027-01-01'
  AND (phone IS NULL OR phone BETWEEN 80000000 AND 99999999)
  AND email NOT IN (SELECT email FROM amb WHERE email IS NOT NULL)
"""

INGEST_FLEET_SQL = """
WITH m AS (SELECT DISTINCT * FROM car_models),
vm AS (
  SELECT * FROM m
  WHERE (brand, model) IN (SELECT (brand, model) FROM m GROUP BY brand, model HAVING count(*) = 1)
    AND brand IS NOT NULL AND model IS NOT NULL AND capacity > 0 AND deposit > 0 AND daily > 0
),
c AS (SELECT DISTINCT * FROM car_details),
one AS (SELECT plate FROM c GROUP BY plate HAVING count(*) = 1)
SELECT c.plate, c.color, c.pyear, c.brand, c.model, c.zip, vm.capacity, vm.deposit, vm.daily
FROM c JOIN vm ON c.brand = vm.brand AND c.model = vm.model
WHERE c.plate IN (SELECT plate FROM one WHERE plate IS NOT NULL)
  AND c.color IS NOT NULL AND c.zip IS NOT NULL
  AND (c.pyear IS NULL OR c.pyear > 1900)
  AND c.zip IN (SELECT zip FROM locations WHERE zip IS NOT NULL)
"""

INGEST_STAFF_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees),
ve AS (
  SELECT * FROM e
  WHERE eid IN (SELECT eid FROM e GROUP BY eid HAVING count(*) = 1)
    AND eid IS NOT NULL AND ename IS NOT NULL AND zip IS NOT NULL
    AND (ephone IS NULL OR ephone BETWEEN 80000000 AND 99999999)
    AND zip IN (SELECT zip FROM locations WHERE zip IS NOT NULL)
),
d AS (SELECT DISTINCT * FROM drivers),
vd AS (
  SELECT * FROM d
  WHERE eid IN (SELECT eid FROM ve) AND pdvl IS NOT NULL
    AND pdvl NOT IN (SELECT pdvl FROM d WHERE pdvl IS NOT NULL GROUP BY pdvl HAVING count(*) > 1)
)
SELECT ve.eid, ve.ename, ve.ephone, ve.zip, vd.pdvl FROM ve LEFT JOIN vd ON ve.eid = vd.eid
"""

MERGE_BOOKING_UPDATES_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM bookings)
QUALIFY row_number() OVER (PARTITION BY bid ORDER BY logged_at DESC) = 1
"""

EXPORT_CSV_SQL = """
SELECT email, CAST(dob AS VARCHAR) AS dob, address, CAST(phone AS VARCHAR) AS phone, fsname, lsname
FROM renters
"""
