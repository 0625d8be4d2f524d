"""Building a consistent rental database from raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators import database
from fleetwise.session import new_output_dir
from fleetwise.sources.tables import load_tables, table_path


def build_rental_database(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write a rental database that keeps every constraint and business rule.

    ``out/database`` gets the eleven loaded tables and can be the root of any other job.
    ``out/left_out`` gets the other rows, with the reasons why each stays out. Returns
    for every key of every table whether it is loaded. The same input gives the same tables.
    """
    out = out or new_output_dir(spark, "rental_database")

    def save(name: str, judged: DataFrame) -> tuple[DataFrame, DataFrame]:
        judged = judged.persist()
        fits = F.size("reasons") == 0
        parts = {"database": judged.where(fits).drop("reasons"), "left_out": judged.where(~fits)}
        for part, rows in parts.items():
            rows.write.mode("overwrite").parquet(table_path(f"{out}/{part}", name))
        judged.unpersist()
        return tuple(spark.read.schema(rows.schema).parquet(table_path(f"{out}/{part}", name)) for part, rows in parts.items())

    return database.load_database(load_tables(spark, root, database.LOAD_ORDER), save)


# Plain SQL for the tables that load before any assignment.
LOADED_MASTER_TABLES_SQL = """
WITH offices AS (
  SELECT DISTINCT *, count(*) OVER (PARTITION BY zip) AS held FROM (SELECT DISTINCT * FROM locations)
),
office_ok AS (SELECT * FROM offices WHERE held = 1 AND zip IS NOT NULL AND lname IS NOT NULL AND laddr IS NOT NULL),
office AS (SELECT * FROM office_ok o WHERE NOT EXISTS (SELECT 1 FROM office_ok p WHERE p.lname = o.lname AND p.zip < o.zip)),
renter AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY email) AS held FROM (SELECT DISTINCT * FROM renters))
  WHERE held = 1 AND email IS NOT NULL AND dob < DATE '2027-01-01' AND address IS NOT NULL AND fsname IS NOT NULL
    AND lsname IS NOT NULL AND coalesce(phone BETWEEN 80000000 AND 99999999, true)
),
employee AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY eid) AS held FROM (SELECT DISTINCT * FROM employees))
  WHERE held = 1 AND eid IS NOT NULL AND ename IS NOT NULL AND zip IN (SELECT zip FROM office)
    AND coalesce(ephone BETWEEN 80000000 AND 99999999, true)
),
driver_ok AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY eid) AS held FROM (SELECT DISTINCT * FROM drivers))
  WHERE held = 1 AND pdvl IS NOT NULL AND eid IN (SELECT eid FROM employee)
),
driver AS (SELECT * FROM driver_ok d WHERE NOT EXISTS (SELECT 1 FROM driver_ok p WHERE p.pdvl = d.pdvl AND p.eid < d.eid)),
catalogue AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY brand, model) AS held FROM (SELECT DISTINCT * FROM car_models))
  WHERE held = 1 AND brand IS NOT NULL AND model IS NOT NULL AND capacity > 0 AND deposit > 0 AND daily > 0
),
car AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY plate) AS held FROM (SELECT DISTINCT * FROM car_details))
  WHERE held = 1 AND plate IS NOT NULL AND color IS NOT NULL AND coalesce(pyear > 1900, true)
    AND zip IN (SELECT zip FROM office) AND (brand, model) IN (SELECT (brand, model) FROM catalogue)
),
booking AS (
  SELECT * FROM (SELECT DISTINCT * FROM bookings QUALIFY rank() OVER (PARTITION BY bid ORDER BY logged_at DESC) = 1)
  WHERE bid IS NOT NULL AND ccnum IS NOT NULL AND days > 0 AND bdate < sdate AND email IN (SELECT email FROM renter)
    AND zip IN (SELECT zip FROM office) AND (brand, model) IN (SELECT (brand, model) FROM catalogue)
)
SELECT DISTINCT 'locations' AS table_name, zip::VARCHAR AS row_key, NULL::VARCHAR AS model, zip IN (SELECT zip FROM office) AS loaded FROM locations
UNION ALL SELECT DISTINCT 'renters', email, NULL, email IN (SELECT email FROM renter) FROM renters
UNION ALL SELECT DISTINCT 'employees', eid::VARCHAR, NULL, eid IN (SELECT eid FROM employee) FROM employees
UNION ALL SELECT DISTINCT 'drivers', eid::VARCHAR, NULL, eid IN (SELECT eid FROM driver) FROM drivers
UNION ALL SELECT DISTINCT 'car_models', brand, model, (brand, model) IN (SELECT (brand, model) FROM catalogue) FROM car_models
UNION ALL SELECT DISTINCT 'car_details', plate, NULL, plate IN (SELECT plate FROM car) FROM car_details
UNION ALL SELECT DISTINCT 'bookings', bid::VARCHAR, NULL, bid IN (SELECT bid FROM booking) FROM bookings
"""
