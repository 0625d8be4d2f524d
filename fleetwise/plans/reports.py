"""Operational report jobs, with their parameters.

The SQL constants state the same results in plain SQL over views named after
the tables; the test suite compares the jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetwise.operators import reports
from fleetwise.schema import KEYS, SCHEMAS
from fleetwise.sources.tables import load_tables

LO = dt.date(2025, 1, 1)
HI = dt.date(2025, 3, 31)
RENTAL_DAY = dt.date(2025, 8, 15)
OVERDUE_AS_OF = dt.date(2026, 7, 1)


def active_rentals_on_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_rentals_on_day(load_tables(spark, root, ["bookings", "assigns"]), RENTAL_DAY)


def idle_cars(spark: SparkSession, root: str) -> DataFrame:
    return reports.idle_cars(load_tables(spark, root, ["car_details", "assigns", "bookings"]), LO, HI)


def car_turnaround_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.car_turnaround_gaps(load_tables(spark, root, ["assigns", "bookings"]))


def driver_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return reports.driver_utilisation(load_tables(spark, root, ["hires"]), 2025)


def daily_fleet_utilisation(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["locations", "car_details", "assigns", "bookings"])
    return reports.daily_fleet_utilisation(t, LO, HI)


def lifecycle_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["bookings", "assigns", "handover", "car_returns", "hires"])
    return reports.lifecycle_funnel(t)


def renter_spend(spark: SparkSession, root: str) -> DataFrame:
    return reports.renter_spend(load_tables(spark, root, ["bookings", "assigns", "car_models"]))


def cross_location_hires(spark: SparkSession, root: str) -> DataFrame:
    return reports.cross_location_hires(load_tables(spark, root, ["hires", "bookings", "employees"]))


def late_arriving_rows(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_arriving_rows(load_tables(spark, root, ["assigns", "hires", "bookings"]))


def overdue_returns(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["handover", "car_returns", "bookings"])
    return reports.overdue_returns(t, OVERDUE_AS_OF)


def settlement_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.settlement_summary(load_tables(spark, root, ["car_returns", "bookings"]))


def reconcile_return_costs(spark: SparkSession, root: str) -> DataFrame:
    return reports.reconcile_return_costs(load_tables(spark, root, ["car_returns", "bookings", "car_models"]))


def pool_demand_supply(spark: SparkSession, root: str) -> DataFrame:
    return reports.pool_demand_supply(load_tables(spark, root, ["bookings", "assigns", "car_details"]))


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeated_rows_report(load_tables(spark, root, list(KEYS)))


def approx_fleet_cost_by_location(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, ["locations", "assigns", "bookings", "car_details"])
    return reports.approx_fleet_cost_by_location(t, LO, HI)


def approx_distinct_renters(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_renters(load_tables(spark, root, ["bookings"]), 2025)


def approx_booking_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_booking_value_quantiles(load_tables(spark, root, ["bookings", "assigns", "car_models"]))


def driver_hire_income(spark: SparkSession, root: str) -> DataFrame:
    return reports.driver_hire_income(load_tables(spark, root, ["hires", "employees"]), LO, HI)


def booking_amendments(spark: SparkSession, root: str) -> DataFrame:
    return reports.booking_amendments(load_tables(spark, root, ["bookings"]))


def cross_office_returns(spark: SparkSession, root: str) -> DataFrame:
    return reports.cross_office_returns(load_tables(spark, root, ["car_returns", "handover", "employees"]))


def office_return_flows(spark: SparkSession, root: str) -> DataFrame:
    return reports.office_return_flows(load_tables(spark, root, ["car_returns", "handover", "employees"]))


# Plain SQL statements of the same results, over views named after the tables.

_CB = """cb AS (
  SELECT * FROM (SELECT DISTINCT * FROM bookings)
  QUALIFY row_number() OVER (PARTITION BY bid ORDER BY logged_at DESC) = 1
)"""

ACTIVE_RENTALS_ON_DAY_SQL = f"""
WITH {_CB}
SELECT b.bid, a.plate, b.zip, b.sdate, b.days
FROM cb b JOIN (SELECT DISTINCT bid, plate FROM assigns) a ON a.bid = b.bid
WHERE b.sdate <= DATE '2025-08-15' AND b.sdate + (b.days - 1) >= DATE '2025-08-15'
"""

IDLE_CARS_SQL = f"""
WITH {_CB}
SELECT DISTINCT plate, brand, model, zip FROM car_details c
WHERE NOT EXISTS (
  SELECT 1 FROM assigns a JOIN cb b ON a.bid = b.bid
  WHERE a.plate = c.plate AND b.sdate <= DATE '2025-03-31' AND b.sdate + (b.days - 1) >= DATE '2025-01-01'
)
"""

CAR_TURNAROUND_GAPS_SQL = f"""
WITH {_CB},
r AS (
  SELECT a.plate, a.bid, b.sdate, b.days FROM (SELECT DISTINCT bid, plate FROM assigns) a
  JOIN cb b ON a.bid = b.bid WHERE b.sdate IS NOT NULL
),
n AS (
  SELECT plate, bid, sdate, days,
    lead(bid) OVER (PARTITION BY plate ORDER BY sdate, bid) AS next_bid,
    lead(sdate) OVER (PARTITION BY plate ORDER BY sdate, bid) AS next_sdate
  FROM r
)
SELECT plate, bid, next_bid, CAST(next_sdate - (sdate + (days - 1)) - 1 AS INT) AS gap_days
FROM n WHERE next_bid IS NOT NULL
"""

DRIVER_UTILISATION_SQL = """
WITH h AS (SELECT DISTINCT eid, fromdate, todate FROM hires WHERE fromdate <= todate),
d AS (
  SELECT DISTINCT h.eid, CAST(t.day AS DATE) AS day
  FROM h, LATERAL (SELECT unnest(generate_series(h.fromdate, h.todate, INTERVAL 1 DAY)) AS day) t
)
SELECT eid, CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS INT) AS hired_days
FROM d WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2
"""

DAILY_FLEET_UTILISATION_SQL = f"""
WITH {_CB},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d)),
cars AS (SELECT DISTINCT plate, zip FROM car_details),
fleet AS (SELECT zip, count(DISTINCT plate) AS cars FROM cars GROUP BY zip),
rent AS (
  SELECT c.zip, d.day, count(DISTINCT a.plate) AS on_rent
  FROM assigns a JOIN cb b ON a.bid = b.bid JOIN cars c ON c.plate = a.plate
  JOIN days d ON d.day BETWEEN b.sdate AND b.sdate + (b.days - 1)
  GROUP BY 1, 2
)
SELECT l.zip, d.day, CAST(coalesce(f.cars, 0) AS BIGINT) AS cars, CAST(coalesce(r.on_rent, 0) AS BIGINT) AS on_rent,
  CASE WHEN coalesce(f.cars, 0) > 0 THEN coalesce(r.on_rent, 0) / f.cars END AS utilisation
FROM (SELECT DISTINCT zip FROM locations) l CROSS JOIN days d
LEFT JOIN fleet f ON f.zip = l.zip
LEFT JOIN rent r ON r.zip = l.zip AND r.day = d.day
"""

LIFECYCLE_FUNNEL_SQL = f"""
WITH {_CB}
SELECT zip, count(*) AS n_bookings,
  count(*) FILTER (WHERE bid IN (SELECT bid FROM assigns)) AS assigned,
  count(*) FILTER (WHERE bid IN (SELECT bid FROM handover)) AS handed_over,
  count(*) FILTER (WHERE bid IN (SELECT bid FROM car_returns)) AS returned,
  count(*) FILTER (WHERE bid IN (SELECT bid FROM hires)) AS hired
FROM cb GROUP BY zip
"""

RENTER_SPEND_SQL = f"""
WITH {_CB},
x AS (
  SELECT b.*, b.bid IN (SELECT bid FROM assigns) AS assigned, m.daily
  FROM cb b LEFT JOIN (SELECT DISTINCT brand, model, daily FROM car_models) m ON m.brand = b.brand AND m.model = b.model
  WHERE b.email IS NOT NULL
)
SELECT email, count(*) AS n_bookings, count(*) FILTER (WHERE assigned) AS n_assigned,
  CAST(coalesce(sum(CASE WHEN assigned THEN daily * days END), 0) AS DECIMAL(38,4)) AS rental_income,
  min(sdate) AS first_sdate, max(sdate) AS last_sdate
FROM x GROUP BY email
"""

CROSS_LOCATION_HIRES_SQL = f"""
WITH {_CB}
SELECT h.bid, h.eid, b.zip AS booking_zip, e.zip AS driver_zip, CAST(h.todate - h.fromdate + 1 AS INT) AS hire_days
FROM (SELECT DISTINCT bid, eid, fromdate, todate FROM hires) h
JOIN cb b ON b.bid = h.bid JOIN (SELECT DISTINCT eid, zip FROM employees) e ON e.eid = h.eid
WHERE b.zip <> e.zip
"""

LATE_ARRIVING_ROWS_SQL = f"""
WITH {_CB},
x AS (
  SELECT 'assigns' AS table_name, a.bid, a.logged_at, b.sdate AS event_date
  FROM (SELECT DISTINCT bid, logged_at FROM assigns) a JOIN cb b ON a.bid = b.bid WHERE b.sdate IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'hires', bid, logged_at, todate FROM hires
)
SELECT table_name, bid, logged_at, event_date,
  CAST(CAST(timezone('UTC', logged_at) AS DATE) - event_date AS INT) AS days_late
FROM x WHERE CAST(timezone('UTC', logged_at) AS DATE) - event_date >= 1
"""

OVERDUE_RETURNS_SQL = f"""
WITH {_CB}
SELECT b.bid, b.zip, b.sdate + (b.days - 1) AS last_day,
  CAST(DATE '2026-07-01' - (b.sdate + (b.days - 1)) AS INT) AS days_overdue
FROM (SELECT DISTINCT bid FROM handover) h JOIN cb b ON b.bid = h.bid
WHERE h.bid NOT IN (SELECT bid FROM car_returns WHERE bid IS NOT NULL)
  AND b.sdate IS NOT NULL AND b.sdate + (b.days - 1) < DATE '2026-07-01'
"""

SETTLEMENT_SUMMARY_SQL = f"""
WITH {_CB}
SELECT b.zip, CAST(date_trunc('month', timezone('UTC', r.logged_at)) AS DATE) AS month, count(*) AS n_returns,
  CAST(coalesce(sum(r.cost) FILTER (WHERE r.cost > 0), 0) AS DECIMAL(38,4)) AS charged,
  CAST(coalesce(sum(-r.cost) FILTER (WHERE r.cost < 0), 0) AS DECIMAL(38,4)) AS refunded,
  CAST(coalesce(sum(r.cost), 0) AS DECIMAL(38,4)) AS net
FROM (SELECT DISTINCT * FROM car_returns) r JOIN cb b ON b.bid = r.bid
GROUP BY 1, 2
"""

RECONCILE_RETURN_COSTS_SQL = f"""
WITH {_CB},
x AS (
  SELECT r.bid, r.cost AS stored_cost,
    CAST(round(m.daily * b.days - m.deposit, 0) AS DECIMAL(18,4)) AS expected_cost
  FROM (SELECT DISTINCT bid, cost FROM car_returns) r
  LEFT JOIN cb b ON b.bid = r.bid
  LEFT JOIN (SELECT DISTINCT brand, model, deposit, daily FROM car_models) m ON m.brand = b.brand AND m.model = b.model
)
SELECT * FROM x WHERE expected_cost IS NULL OR stored_cost <> expected_cost
"""

POOL_DEMAND_SUPPLY_SQL = f"""
WITH {_CB},
c AS (SELECT brand, model, zip, count(DISTINCT plate) AS cars FROM car_details GROUP BY 1, 2, 3),
d AS (
  SELECT brand, model, zip,
    count(*) FILTER (WHERE bid IN (SELECT bid FROM assigns)) AS assigned,
    count(*) FILTER (WHERE bid NOT IN (SELECT bid FROM assigns WHERE bid IS NOT NULL)) AS pending
  FROM cb GROUP BY 1, 2, 3
)
SELECT coalesce(c.brand, d.brand) AS brand, coalesce(c.model, d.model) AS model, coalesce(c.zip, d.zip) AS zip,
  CAST(coalesce(cars, 0) AS BIGINT) AS cars, CAST(coalesce(assigned, 0) AS BIGINT) AS assigned,
  CAST(coalesce(pending, 0) AS BIGINT) AS pending
FROM c FULL OUTER JOIN d ON c.brand = d.brand AND c.model = d.model AND c.zip = d.zip
"""


def _repeated_sql(name: str) -> str:
    keys = KEYS[name]
    cols = ", ".join(f.name for f in SCHEMAS[name].fields)
    known = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {name})) AS distinct_rows, "
        f"(SELECT count(*) FROM (SELECT {', '.join(keys)} FROM (SELECT DISTINCT {cols} FROM {name}) "
        f"WHERE {known} GROUP BY {', '.join(keys)} HAVING count(*) > 1)) AS repeated_keys"
    )


REPEATED_ROWS_REPORT_SQL = "\nUNION ALL\n".join(_repeated_sql(n) for n in KEYS)

DRIVER_HIRE_INCOME_SQL = f"""
WITH w AS (
  SELECT * FROM (SELECT DISTINCT * FROM hires)
  WHERE fromdate <= DATE '{HI}' AND todate >= DATE '{LO}'
)
SELECT w.eid, e.zip, count(*) AS n_hires, CAST(sum(todate - fromdate + 1) AS BIGINT) AS hired_days,
  CAST(sum((todate - fromdate + 1) * 10) AS DECIMAL(38,4)) AS hire_income
FROM w LEFT JOIN (SELECT DISTINCT eid, zip FROM employees) e ON w.eid = e.eid
GROUP BY w.eid, e.zip
"""

BOOKING_AMENDMENTS_SQL = """
SELECT bid, count(*) AS n_versions, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
  count(DISTINCT struct_pack(v := sdate)) > 1 AS sdate_changed,
  count(DISTINCT struct_pack(v := days)) > 1 AS days_changed,
  count(DISTINCT struct_pack(b := brand, m := model)) > 1 AS model_changed,
  count(DISTINCT struct_pack(v := zip)) > 1 AS zip_changed
FROM (SELECT DISTINCT * FROM bookings WHERE bid IS NOT NULL)
GROUP BY bid HAVING count(*) > 1
"""

CROSS_OFFICE_RETURNS_SQL = """
WITH e AS (SELECT DISTINCT eid, zip FROM employees)
SELECT r.bid, h.eid AS handover_eid, he.zip AS handover_zip, r.eid AS return_eid, re.zip AS return_zip
FROM (SELECT DISTINCT bid, eid FROM car_returns) r
JOIN (SELECT DISTINCT bid, eid FROM handover) h ON r.bid = h.bid
JOIN e re ON r.eid = re.eid
JOIN e he ON h.eid = he.eid
WHERE re.zip <> he.zip
"""

OFFICE_RETURN_FLOWS_SQL = """
WITH e AS (SELECT DISTINCT eid, zip FROM employees),
r AS (SELECT DISTINCT bid, eid, logged_at FROM car_returns),
h AS (SELECT DISTINCT bid, eid FROM handover)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', r.logged_at) AS DATE)) AS DATE) AS month,
  he.zip AS from_zip, re.zip AS to_zip, count(DISTINCT r.bid) AS n_returns
FROM r JOIN h ON r.bid = h.bid
JOIN e re ON r.eid = re.eid
JOIN e he ON h.eid = he.eid
GROUP BY 1, 2, 3
"""
