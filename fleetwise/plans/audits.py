"""Audit jobs: declared constraints and business rules over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwise.operators import audits, rules
from fleetwise.schema import FOREIGN_KEYS, KEYS, RENTAL_TABLES, UNIQUE, required_columns
from fleetwise.session import new_output_dir
from fleetwise.sources.tables import load_tables


def _all(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return load_tables(spark, root, RENTAL_TABLES)


def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_not_null(_all(spark, root))


def audit_row_checks(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_row_checks(_all(spark, root))


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_primary_keys(_all(spark, root))


def audit_unique_names(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_unique_names(load_tables(spark, root, ["locations", "drivers"]))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_foreign_keys(_all(spark, root))


def audit_constraints(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All constraint violations, written as a table and read back."""
    out = out or new_output_dir(spark, "audit_constraints")
    audits.audit_constraints(_all(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _rule_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return load_tables(spark, root, ["hires", "assigns", "handover", "bookings", "employees", "car_details"])


def audit_driver_double_booking(spark: SparkSession, root: str) -> DataFrame:
    return rules.driver_double_booking(load_tables(spark, root, ["hires"]))


def audit_car_double_booking(spark: SparkSession, root: str) -> DataFrame:
    return rules.car_double_booking(load_tables(spark, root, ["assigns", "bookings"]))


def audit_handover_location(spark: SparkSession, root: str) -> DataFrame:
    return rules.handover_location(load_tables(spark, root, ["handover", "bookings", "employees"]))


def audit_assigned_model(spark: SparkSession, root: str) -> DataFrame:
    return rules.assigned_model(load_tables(spark, root, ["assigns", "bookings", "car_details"]))


def audit_assigned_location(spark: SparkSession, root: str) -> DataFrame:
    return rules.assigned_location(load_tables(spark, root, ["assigns", "bookings", "car_details"]))


def audit_hire_within_booking(spark: SparkSession, root: str) -> DataFrame:
    return rules.hire_within_booking(load_tables(spark, root, ["hires", "bookings"]))


def audit_business_rules(spark: SparkSession, root: str) -> DataFrame:
    return rules.audit_business_rules(_rule_tables(spark, root))


def hire_conflict_groups(spark: SparkSession, root: str) -> DataFrame:
    return rules.hire_conflict_groups(load_tables(spark, root, ["hires"]))


def car_conflict_groups(spark: SparkSession, root: str) -> DataFrame:
    return rules.car_conflict_groups(load_tables(spark, root, ["assigns", "bookings"]))


# Plain SQL statements of the same results, over views named after the tables.


def _key_sql(name: str) -> str:
    parts = [f"coalesce(CAST({k} AS VARCHAR), '')" for k in KEYS[name]]
    return parts[0] if len(parts) == 1 else " || '|' || ".join(parts)


AUDIT_NOT_NULL_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, {_key_sql(t)} AS row_key FROM {t} WHERE {c} IS NULL"
    for t in RENTAL_TABLES
    for c in required_columns(t)
) + "\n)"

_CHECKS_SQL = [
    ("renters", "dob_before_now", "dob < DATE '2027-01-01'"),
    ("renters", "phone_range", "phone BETWEEN 80000000 AND 99999999"),
    ("employees", "ephone_range", "ephone BETWEEN 80000000 AND 99999999"),
    ("car_models", "capacity_positive", "capacity > 0"),
    ("car_models", "deposit_positive", "deposit > 0"),
    ("car_models", "daily_positive", "daily > 0"),
    ("car_details", "pyear_after_1900", "pyear > 1900"),
    ("bookings", "days_positive", "days > 0"),
    ("bookings", "booked_before_start", "bdate < sdate"),
    ("car_returns", "card_for_charge", "cost <= 0 OR ccnum IS NOT NULL"),
    ("hires", "dates_ordered", "todate >= fromdate"),
]

AUDIT_ROW_CHECKS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'check:{r}' AS rule, {_key_sql(t)} AS row_key FROM {t} WHERE NOT coalesce(({p}), TRUE)"
    for t, r, p in _CHECKS_SQL
) + "\n)"

AUDIT_PRIMARY_KEYS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'primary_key' AS rule, {_key_sql(t)} AS row_key FROM {t} "
    f"GROUP BY {', '.join(KEYS[t])} HAVING count(*) > 1 OR " + " OR ".join(f"{k} IS NULL" for k in KEYS[t])
    for t in RENTAL_TABLES
) + "\n)"

AUDIT_UNIQUE_NAMES_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'unique:{c}' AS rule, {_key_sql(t)} AS row_key FROM {t} "
    f"WHERE {c} IN (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    for t, c in UNIQUE
) + "\n)"

AUDIT_FOREIGN_KEYS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'foreign_key:{','.join(cs)}' AS rule, {_key_sql(t)} AS row_key FROM {t} c "
    f"WHERE " + " AND ".join(f"c.{x} IS NOT NULL" for x in cs)
    + f" AND NOT EXISTS (SELECT 1 FROM {p} q WHERE " + " AND ".join(f"q.{y} = c.{x}" for x, y in zip(cs, ps)) + ")"
    for t, cs, p, ps in FOREIGN_KEYS
) + "\n)"

AUDIT_CONSTRAINTS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"({q})" for q in [AUDIT_NOT_NULL_SQL, AUDIT_ROW_CHECKS_SQL, AUDIT_PRIMARY_KEYS_SQL, AUDIT_UNIQUE_NAMES_SQL, AUDIT_FOREIGN_KEYS_SQL]
) + "\n)"

_CB = """cb AS (
  SELECT * FROM (SELECT DISTINCT * FROM bookings)
  QUALIFY row_number() OVER (PARTITION BY bid ORDER BY logged_at DESC) = 1
)"""

AUDIT_DRIVER_DOUBLE_BOOKING_SQL = """
WITH h AS (SELECT DISTINCT bid, eid, fromdate, todate FROM hires)
SELECT DISTINCT a.eid, a.bid, b.bid AS other_bid
FROM h a JOIN h b ON a.eid = b.eid AND a.bid < b.bid
WHERE a.fromdate <= b.todate AND b.fromdate <= a.todate
"""

AUDIT_CAR_DOUBLE_BOOKING_SQL = f"""
WITH {_CB},
p AS (
  SELECT DISTINCT a.bid, a.plate, b.sdate, b.sdate + (b.days - 1) AS edate
  FROM (SELECT DISTINCT bid, plate FROM assigns) a JOIN cb b ON a.bid = b.bid
  WHERE b.sdate IS NOT NULL
)
SELECT DISTINCT x.plate, x.bid, y.bid AS other_bid
FROM p x JOIN p y ON x.plate = y.plate AND x.bid < y.bid
WHERE x.sdate <= x.edate AND y.sdate <= y.edate AND x.sdate <= y.edate AND y.sdate <= x.edate
"""

AUDIT_HANDOVER_LOCATION_SQL = f"""
WITH {_CB}
SELECT h.bid, h.eid, b.zip AS booking_zip, e.zip AS employee_zip
FROM (SELECT DISTINCT bid, eid FROM handover) h
JOIN cb b ON h.bid = b.bid
JOIN (SELECT DISTINCT eid, zip FROM employees) e ON h.eid = e.eid
WHERE b.zip <> e.zip
"""

AUDIT_ASSIGNED_MODEL_SQL = f"""
WITH {_CB}
SELECT a.bid, a.plate
FROM (SELECT DISTINCT bid, plate FROM assigns) a LEFT JOIN cb b ON a.bid = b.bid
WHERE NOT EXISTS (
  SELECT 1 FROM car_details c WHERE c.plate = a.plate AND c.brand = b.brand AND c.model = b.model
)
"""

AUDIT_ASSIGNED_LOCATION_SQL = f"""
WITH {_CB}
SELECT a.bid, a.plate, b.zip AS booking_zip, c.zip AS car_zip
FROM (SELECT DISTINCT bid, plate FROM assigns) a
JOIN cb b ON a.bid = b.bid
JOIN (SELECT DISTINCT plate, zip FROM car_details) c ON a.plate = c.plate
WHERE b.zip <> c.zip
"""

AUDIT_HIRE_WITHIN_BOOKING_SQL = f"""
WITH {_CB}
SELECT h.bid, h.eid, h.fromdate, h.todate, b.sdate, b.days
FROM (SELECT DISTINCT bid, eid, fromdate, todate FROM hires) h JOIN cb b ON h.bid = b.bid
WHERE h.fromdate < b.sdate OR h.todate > b.sdate + b.days
"""

AUDIT_BUSINESS_RULES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'hires' AS table_name, 'driver_double_booking' AS rule, CAST(bid AS VARCHAR) AS row_key FROM ({AUDIT_DRIVER_DOUBLE_BOOKING_SQL})
  UNION ALL SELECT 'hires', 'driver_double_booking', CAST(other_bid AS VARCHAR) FROM ({AUDIT_DRIVER_DOUBLE_BOOKING_SQL})
  UNION ALL SELECT 'assigns', 'car_double_booking', CAST(bid AS VARCHAR) FROM ({AUDIT_CAR_DOUBLE_BOOKING_SQL})
  UNION ALL SELECT 'assigns', 'car_double_booking', CAST(other_bid AS VARCHAR) FROM ({AUDIT_CAR_DOUBLE_BOOKING_SQL})
  UNION ALL SELECT 'handover', 'handover_location', CAST(bid AS VARCHAR) FROM ({AUDIT_HANDOVER_LOCATION_SQL})
  UNION ALL SELECT 'assigns', 'assigned_model', CAST(bid AS VARCHAR) FROM ({AUDIT_ASSIGNED_MODEL_SQL})
  UNION ALL SELECT 'assigns', 'assigned_location', CAST(bid AS VARCHAR) FROM ({AUDIT_ASSIGNED_LOCATION_SQL})
  UNION ALL SELECT 'hires', 'hire_within_booking', CAST(bid AS VARCHAR) FROM ({AUDIT_HIRE_WITHIN_BOOKING_SQL})
)
"""
