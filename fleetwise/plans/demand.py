"""Jobs on pool use and returning renters, with plain SQL of the same results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetwise.operators import demand
from fleetwise.sources.tables import load_tables


def pool_peak_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.pool_peak_demand(load_tables(spark, root, ["bookings", "car_details"]))


def idle_car_days_by_pool(spark: SparkSession, root: str) -> DataFrame:
    return demand.idle_car_days_by_pool(load_tables(spark, root, ["car_details", "assigns", "bookings"]))


def forecast_pickups(spark: SparkSession, root: str, start: dt.date = dt.date(2026, 4, 1)) -> DataFrame:
    return demand.forecast_pickups(load_tables(spark, root, ["bookings", "locations"]), start)


def renter_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    return demand.renter_repeat_rate(load_tables(spark, root, ["bookings"]))


def renter_account_groups(spark: SparkSession, root: str) -> DataFrame:
    return demand.renter_account_groups(load_tables(spark, root, ["bookings", "renters"]))


_CURRENT = "cb AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY bid ORDER BY logged_at DESC) = 1)"

POOL_PEAK_DEMAND_SQL = f"""
WITH {_CURRENT},
need AS (
  SELECT brand, model, zip, CAST(unnest(generate_series(sdate, sdate + days - 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM cb WHERE sdate IS NOT NULL AND days >= 1),
per_day AS (SELECT brand, model, zip, day, count(*) AS n FROM need GROUP BY ALL),
peaks AS (SELECT brand, model, zip, max(n) AS peak, min_by(day, (-n, day)) AS peak_day FROM per_day GROUP BY ALL),
cars AS (SELECT brand, model, zip, count(DISTINCT plate) AS cars FROM car_details GROUP BY ALL)
SELECT brand, model, zip, coalesce(cars, 0) AS cars, coalesce(peak, 0) AS peak, peak_day,
  greatest(coalesce(peak, 0) - coalesce(cars, 0), 0) AS shortfall
FROM cars FULL JOIN peaks USING (brand, model, zip)
"""

IDLE_CAR_DAYS_BY_POOL_SQL = f"""
WITH {_CURRENT},
cars AS (SELECT DISTINCT plate, brand, model, zip FROM car_details),
used AS (
  SELECT DISTINCT plate, CAST(unnest(generate_series(sdate, sdate + days - 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM cb JOIN assigns USING (bid) WHERE sdate IS NOT NULL AND days >= 1 AND plate IN (SELECT plate FROM cars)),
rented AS (SELECT brand, model, zip, date_trunc('month', day) AS month, count(*) AS rented_days FROM used JOIN cars USING (plate) GROUP BY ALL),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM rented),
pools AS (SELECT brand, model, zip, count(DISTINCT plate) AS cars FROM cars GROUP BY ALL)
SELECT brand, model, zip, CAST(m.month AS DATE) AS month, cars, cars * day(last_day(m.month)) AS car_days,
  coalesce(rented_days, 0) AS rented_days, cars * day(last_day(m.month)) - coalesce(rented_days, 0) AS idle_days
FROM pools CROSS JOIN months m LEFT JOIN rented r USING (brand, model, zip, month)
"""

RENTER_REPEAT_RATE_SQL = f"""
WITH {_CURRENT},
again AS (
  SELECT DISTINCT a.zip, a.email FROM cb a JOIN cb b ON a.email = b.email AND a.bid <> b.bid
  WHERE b.bdate - (a.sdate + a.days - 1) BETWEEN 0 AND 90)
SELECT r.zip, count(*) AS renters, count(g.email) AS repeat_renters, count(g.email) / count(*) AS repeat_rate
FROM (SELECT DISTINCT zip, email FROM cb WHERE email IS NOT NULL) r LEFT JOIN again g ON r.zip = g.zip AND r.email = g.email
GROUP BY r.zip
"""

RENTER_ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE cards AS (
  SELECT DISTINCT email, replace(ccnum, ' ', '') AS card FROM bookings WHERE email IS NOT NULL AND replace(ccnum, ' ', '') <> ''),
links AS (SELECT DISTINCT a.email AS a, b.email AS b FROM cards a JOIN cards b USING (card) WHERE a.email <> b.email),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
groups AS (SELECT a AS email, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a)
SELECT email, group_id, group_size, email IN (SELECT email FROM renters) AS registered FROM groups
"""
