"""Revenue and ranking jobs for the report window 2025-01-01 .. 2025-03-31.

Each job reads the tables it needs under ``root`` and returns a lazy
DataFrame. The SQL constants state the same results in plain SQL over views
named after the tables; the test suite compares the jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.operators import ranking, revenue
from fleetwise.sources.tables import load_tables

LO = dt.date(2025, 1, 1)
HI = dt.date(2025, 3, 31)
TOP_N = 10

REVENUE_TABLES = ["locations", "bookings", "assigns", "car_models", "hires", "employees", "car_details"]


def _tables(spark: SparkSession, root: str, names=REVENUE_TABLES) -> dict[str, DataFrame]:
    return load_tables(spark, root, names)


def rental_income(spark: SparkSession, root: str) -> DataFrame:
    return revenue.rental_income(_tables(spark, root, ["bookings", "assigns", "car_models"]), LO, HI)


def driver_income(spark: SparkSession, root: str) -> DataFrame:
    return revenue.driver_income(_tables(spark, root, ["hires"]), LO, HI)


def fleet_cost(spark: SparkSession, root: str) -> DataFrame:
    return revenue.fleet_cost(_tables(spark, root, ["bookings", "assigns"]), LO, HI)


def compute_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.compute_revenue(_tables(spark, root, ["bookings", "assigns", "car_models", "hires"]), LO, HI)


def revenue_by_location(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_location(_tables(spark, root), LO, HI)


def revenue_ties(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_ties(revenue.revenue_by_location(_tables(spark, root), LO, HI))


def location_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return ranking.location_leaderboard(revenue.revenue_by_location(_tables(spark, root), LO, HI))


def top_n_location(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_n_location(revenue.revenue_by_location(_tables(spark, root), LO, HI), TOP_N)


def monthly_revenue_by_location(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_revenue_by_location(_tables(spark, root), 2025)


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How far late rows and amended bookings have changed each month's revenue since it closed."""
    return revenue.revenue_restatements(_tables(spark, root), 2025)


def revenue_by_model(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_model(_tables(spark, root, ["bookings", "assigns", "car_models"]), LO, HI)


def top_models_per_location(spark: SparkSession, root: str) -> DataFrame:
    income = revenue.model_income_by_location(_tables(spark, root, ["bookings", "assigns", "car_models"]), LO, HI)
    return ranking.top_per_group(income, "rental_income", ["zip"], 3).select(
        "zip", "brand", "model", "rental_income", "rank"
    )


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_rollup(_tables(spark, root, ["bookings", "assigns", "car_models"]), 2025)


def compare_leaderboards_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboards of Q1 and Q2 2025 compared position by position."""
    t = _tables(spark, root)
    left = ranking.location_leaderboard(revenue.revenue_by_location(t, dt.date(2025, 1, 1), dt.date(2025, 3, 31)))
    right = ranking.location_leaderboard(revenue.revenue_by_location(t, dt.date(2025, 4, 1), dt.date(2025, 6, 30)))
    out = ranking.compare_ordered(left, right, "position", ["zip", "revenue"])
    return out.select(
        F.col("position").cast("int").alias("position"),
        "left_zip",
        "left_revenue",
        "right_zip",
        "right_revenue",
        "same",
    )


# Plain SQL statements of the same results, over views named after the tables.

CURRENT_BOOKINGS_SQL = """
cb AS (
  SELECT * FROM (SELECT DISTINCT * FROM bookings)
  QUALIFY row_number() OVER (PARTITION BY bid ORDER BY logged_at DESC) = 1
),
win AS (
  SELECT * FROM cb
  WHERE sdate <= DATE '{hi}' AND sdate + (days - 1) >= DATE '{lo}'
),
models AS (SELECT DISTINCT brand, model, deposit, daily FROM car_models),
rent AS (
  SELECT w.bid, w.zip, w.brand, w.model, CAST(m.daily * w.days AS DECIMAL(38,4)) AS amount
  FROM win w JOIN models m ON w.brand = m.brand AND w.model = m.model
  WHERE w.bid IN (SELECT bid FROM assigns)
),
hire AS (
  SELECT eid, CAST((todate - fromdate + 1) * 10 AS DECIMAL(38,4)) AS amount
  FROM (SELECT DISTINCT * FROM hires)
  WHERE fromdate <= DATE '{hi}' AND todate >= DATE '{lo}'
),
plates AS (
  SELECT DISTINCT plate FROM assigns WHERE bid IN (SELECT bid FROM win)
)
"""


def _with(lo: dt.date, hi: dt.date) -> str:
    return "WITH " + CURRENT_BOOKINGS_SQL.format(lo=lo.isoformat(), hi=hi.isoformat())


RENTAL_INCOME_SQL = _with(LO, HI) + """
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS rental_income FROM rent
"""

DRIVER_INCOME_SQL = _with(LO, HI) + """
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS driver_income FROM hire
"""

FLEET_COST_SQL = _with(LO, HI) + """
SELECT CAST(100 * count(*) AS DECIMAL(38,4)) AS fleet_cost FROM plates
"""

COMPUTE_REVENUE_SQL = _with(LO, HI) + """
SELECT CAST(
  (SELECT coalesce(sum(amount), 0) FROM rent)
  + (SELECT coalesce(sum(amount), 0) FROM hire)
  - 100 * (SELECT count(*) FROM plates) AS DECIMAL(38,4)) AS revenue
"""

_BY_LOCATION = """,
items AS (
  SELECT zip, amount FROM rent
  UNION ALL
  SELECT e.zip, h.amount FROM hire h JOIN (SELECT DISTINCT eid, zip FROM employees) e ON h.eid = e.eid
  UNION ALL
  SELECT c.zip, -100 FROM plates p JOIN (SELECT DISTINCT plate, zip FROM car_details) c ON p.plate = c.plate
),
rbl AS (
  SELECT l.zip, l.lname, CAST(coalesce(sum(i.amount), 0) AS DECIMAL(38,4)) AS revenue
  FROM (SELECT DISTINCT zip, lname FROM locations) l LEFT JOIN items i ON i.zip = l.zip
  GROUP BY l.zip, l.lname
)
"""

REVENUE_BY_LOCATION_SQL = _with(LO, HI) + _BY_LOCATION + "SELECT zip, lname, revenue FROM rbl"

REVENUE_TIES_SQL = _with(LO, HI) + _BY_LOCATION + "SELECT revenue, count(*) AS n_locations FROM rbl GROUP BY revenue"

LOCATION_LEADERBOARD_SQL = _with(LO, HI) + _BY_LOCATION + """
SELECT zip, lname, revenue,
  CAST((SELECT count(*) FROM rbl r2 WHERE r2.revenue >= r.revenue) AS INT) AS rank,
  CAST(row_number() OVER (ORDER BY revenue DESC, lname COLLATE "C" ASC, zip ASC) AS INT) AS position
FROM rbl r
"""

TOP_N_LOCATION_SQL = _with(LO, HI) + _BY_LOCATION + """
SELECT lname, revenue, rank FROM (
  SELECT lname, revenue,
    CAST((SELECT count(*) FROM rbl r2 WHERE r2.revenue >= r.revenue) AS INT) AS rank
  FROM rbl r
) WHERE rank <= 10
"""

REVENUE_BY_MODEL_SQL = _with(LO, HI) + """
SELECT brand, model, count(*) AS n_bookings, CAST(sum(amount) AS DECIMAL(38,4)) AS rental_income
FROM rent GROUP BY brand, model
"""

TOP_MODELS_PER_LOCATION_SQL = _with(LO, HI) + """,
per AS (
  SELECT zip, brand, model, CAST(sum(amount) AS DECIMAL(38,4)) AS rental_income
  FROM rent GROUP BY zip, brand, model
)
SELECT * FROM (
  SELECT zip, brand, model, rental_income,
    CAST((SELECT count(*) FROM per p2 WHERE p2.zip = p.zip AND p2.rental_income >= p.rental_income) AS INT) AS rank
  FROM per p
) WHERE rank <= 3
"""

REVENUE_ROLLUP_SQL = """
WITH cb AS (
  SELECT * FROM (SELECT DISTINCT * FROM bookings)
  QUALIFY row_number() OVER (PARTITION BY bid ORDER BY logged_at DESC) = 1
),
items AS (
  SELECT b.zip, date_trunc('month', b.sdate)::DATE AS month, m.daily * b.days AS amount
  FROM cb b JOIN (SELECT DISTINCT brand, model, daily FROM car_models) m
    ON b.brand = m.brand AND b.model = m.model
  WHERE b.bid IN (SELECT bid FROM assigns) AND b.sdate BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT zip, month, count(*) AS n_bookings, CAST(sum(amount) AS DECIMAL(38,4)) AS rental_income
FROM items GROUP BY ROLLUP (zip, month)
"""

MONTHLY_REVENUE_BY_LOCATION_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS lo, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS hi
  FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)
),
cb AS (
  SELECT * FROM (SELECT DISTINCT * FROM bookings)
  QUALIFY row_number() OVER (PARTITION BY bid ORDER BY logged_at DESC) = 1
),
win AS (
  SELECT m.lo, b.* FROM cb b JOIN months m ON b.sdate <= m.hi AND b.sdate + (b.days - 1) >= m.lo
),
items AS (
  SELECT w.lo, w.zip, m.daily * w.days AS amount
  FROM win w JOIN (SELECT DISTINCT brand, model, daily FROM car_models) m ON w.brand = m.brand AND w.model = m.model
  WHERE w.bid IN (SELECT bid FROM assigns)
  UNION ALL
  SELECT m.lo, e.zip, (h.todate - h.fromdate + 1) * 10
  FROM (SELECT DISTINCT * FROM hires) h JOIN months m ON h.fromdate <= m.hi AND h.todate >= m.lo
  JOIN (SELECT DISTINCT eid, zip FROM employees) e ON h.eid = e.eid
  UNION ALL
  SELECT p.lo, c.zip, -100
  FROM (SELECT DISTINCT w.lo, a.plate FROM assigns a JOIN win w ON a.bid = w.bid) p
  JOIN (SELECT DISTINCT plate, zip FROM car_details) c ON p.plate = c.plate
)
SELECT m.lo AS month, l.zip, l.lname, CAST(coalesce(sum(i.amount), 0) AS DECIMAL(38,4)) AS revenue
FROM months m CROSS JOIN (SELECT DISTINCT zip, lname FROM locations) l
LEFT JOIN items i ON i.lo = m.lo AND i.zip = l.zip
GROUP BY m.lo, l.zip, l.lname
"""


def _monthly(known: str) -> str:
    """Revenue by month and zip from the bookings, assigns and hires rows that are known for a month m."""
    return f"""
  SELECT lo, zip, sum(amount) AS revenue FROM (
    WITH cb AS (
      SELECT m.lo, m.hi, x.* FROM months m JOIN (SELECT DISTINCT * FROM bookings) x ON {known} WHERE x.bid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY m.lo, x.bid ORDER BY x.logged_at DESC) = 1
    ),
    win AS (SELECT * FROM cb WHERE sdate <= hi AND sdate + (days - 1) >= lo),
    used AS (SELECT DISTINCT m.lo, x.bid, x.plate FROM months m JOIN assigns x ON {known})
    SELECT w.lo, w.zip, p.daily * w.days AS amount
    FROM win w JOIN (SELECT DISTINCT brand, model, daily FROM car_models) p ON w.brand = p.brand AND w.model = p.model
    WHERE (w.lo, w.bid) IN (SELECT (lo, bid) FROM used WHERE bid IS NOT NULL)
    UNION ALL
    SELECT m.lo, e.zip, (x.todate - x.fromdate + 1) * 10
    FROM (SELECT DISTINCT * FROM hires) x JOIN months m ON x.fromdate <= m.hi AND x.todate >= m.lo AND {known}
    JOIN (SELECT DISTINCT eid, zip FROM employees) e ON x.eid = e.eid
    UNION ALL
    SELECT p.lo, c.zip, -100
    FROM (SELECT DISTINCT w.lo, u.plate FROM used u JOIN win w ON u.bid = w.bid AND u.lo = w.lo) p
    JOIN (SELECT DISTINCT plate, zip FROM car_details) c ON p.plate = c.plate
  ) GROUP BY lo, zip"""


REVENUE_RESTATEMENTS_SQL = f"""
WITH months AS (
  SELECT CAST(m AS DATE) AS lo, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS hi
  FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)
),
before AS ({_monthly("CAST(x.logged_at AS DATE) <= m.hi")}),
since AS ({_monthly("true")})
SELECT m.lo AS month, l.zip, CAST(coalesce(b.revenue, 0) AS DECIMAL(38,4)) AS first_reported,
  CAST(coalesce(s.revenue, 0) AS DECIMAL(38,4)) AS restated,
  CAST(coalesce(s.revenue, 0) - coalesce(b.revenue, 0) AS DECIMAL(38,4)) AS change
FROM months m CROSS JOIN (SELECT DISTINCT zip FROM locations WHERE zip IS NOT NULL) l
LEFT JOIN before b ON b.lo = m.lo AND b.zip = l.zip LEFT JOIN since s ON s.lo = m.lo AND s.zip = l.zip
"""


def _board(lo: dt.date, hi: dt.date) -> str:
    return f"""(
  SELECT zip, revenue, row_number() OVER (ORDER BY revenue DESC, lname COLLATE "C" ASC, zip ASC) AS position
  FROM ({_with(lo, hi) + _BY_LOCATION} SELECT zip, lname, revenue FROM rbl)
)"""


COMPARE_LEADERBOARDS_ORDERED_SQL = f"""
SELECT CAST(coalesce(l.position, r.position) AS INT) AS position,
  l.zip AS left_zip, l.revenue AS left_revenue, r.zip AS right_zip, r.revenue AS right_revenue,
  coalesce(l.zip = r.zip AND l.revenue = r.revenue, false) AS same
FROM {_board(dt.date(2025, 1, 1), dt.date(2025, 3, 31))} l
FULL OUTER JOIN {_board(dt.date(2025, 4, 1), dt.date(2025, 6, 30))} r ON l.position = r.position
"""
