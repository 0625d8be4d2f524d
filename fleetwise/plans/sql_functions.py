"""Revenue and office ranking as SQL functions for SQL callers.

``register_rental_sql`` registers the rental tables' derived views (latest booking
versions, assigned bids, model prices, distinct hires, office links) and two
temporary SQL functions over them:

- ``compute_revenue(lo DATE, hi DATE)`` returns DECIMAL(38,4);
- ``top_n_location(n INT, lo DATE, hi DATE)`` returns TABLE(lname, revenue, rank).

Both are SQL-bodied, so Catalyst inlines them into the caller's plan: the
same scans, joins and aggregates as the DataFrame jobs, with no Python in the
query path. Results follow the same rules as the DataFrame jobs: counted in
full when overlapping, current versions, repeats once, last-place tie ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.functions.versions import assigned_bids, car_zips, employee_zips
from fleetwise.operators.revenue import HIRE_RATE, PER_CAR
from fleetwise.plans import revenue as revenue_jobs
from fleetwise.sources.tables import load_tables, register_views

TABLES = ["locations", "bookings", "assigns", "car_models", "hires", "employees", "car_details"]

_WINDOW = "sdate <= hi AND date_add(sdate, days - 1) >= lo"

# Bookings in the window whose row is the latest of their bid; only these rows are moved whole.
_CURRENT = f"""(
  SELECT DISTINCT v.bid, v.sdate, v.days, v.brand, v.model, v.zip
  FROM bookings v JOIN fw_latest_bookings l ON v.bid = l.bid AND v.logged_at = l.logged_at
  WHERE {_WINDOW}
)"""

_RENT = f"""
  SELECT b.bid, b.zip, CAST(p.daily * b.days AS DECIMAL(38,4)) AS amount
  FROM {_CURRENT} b JOIN fw_model_prices p ON b.brand = p.brand AND b.model = p.model
  WHERE b.bid IN (SELECT bid FROM fw_assigned_bids)
"""
_HIRE = f"""
  SELECT eid, CAST((datediff(todate, fromdate) + 1) * {HIRE_RATE} AS DECIMAL(38,4)) AS amount
  FROM fw_hires WHERE fromdate <= hi AND todate >= lo
"""
_PLATES = f"""
  SELECT DISTINCT a.plate FROM fw_assign_plates a JOIN {_CURRENT} b ON a.bid = b.bid
"""

COMPUTE_REVENUE_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION compute_revenue(lo DATE, hi DATE)
RETURNS DECIMAL(38,4)
RETURN CAST(
  (SELECT coalesce(sum(amount), 0) FROM ({_RENT}))
  + (SELECT coalesce(sum(amount), 0) FROM ({_HIRE}))
  - (SELECT CAST(count(*) * {PER_CAR} AS DECIMAL(38,4)) FROM ({_PLATES}))
  AS DECIMAL(38,4))
"""

TOP_N_LOCATION_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION top_n_location(n INT, lo DATE, hi DATE)
RETURNS TABLE (lname STRING, revenue DECIMAL(38,4), rank INT)
RETURN
WITH items AS (
  SELECT zip, amount FROM ({_RENT})
  UNION ALL
  SELECT z.zip, h.amount FROM ({_HIRE}) h JOIN fw_employee_zips z ON h.eid = z.eid
  UNION ALL
  SELECT c.zip, CAST(-{PER_CAR} AS DECIMAL(38,4)) FROM ({_PLATES}) u JOIN fw_car_zips c ON u.plate = c.plate
),
per_zip AS (SELECT zip, CAST(sum(amount) AS DECIMAL(38,4)) AS revenue FROM items GROUP BY zip),
board AS (
  SELECT o.lname, CAST(coalesce(p.revenue, 0) AS DECIMAL(38,4)) AS revenue
  FROM fw_offices o LEFT JOIN per_zip p ON o.zip = p.zip
),
ranked AS (
  SELECT lname, revenue,
    CAST(count(*) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INT) AS rank
  FROM board
)
SELECT lname, revenue, rank FROM ranked WHERE n IS NULL OR rank <= n
"""


def register_rental_sql(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register the tables under their own names, the derived views and the two SQL functions."""
    register_views(tables)
    views = {
        "fw_latest_bookings": tables["bookings"].groupBy("bid").agg(F.max("logged_at").alias("logged_at")),
        "fw_assigned_bids": assigned_bids(tables["assigns"]),
        "fw_model_prices": tables["car_models"].select("brand", "model", "deposit", "daily").distinct(),
        "fw_hires": tables["hires"].distinct(),
        "fw_assign_plates": tables["assigns"].select("bid", "plate"),
        "fw_employee_zips": employee_zips(tables["employees"]),
        "fw_car_zips": car_zips(tables["car_details"]),
        "fw_offices": tables["locations"].select("zip", "lname").where(F.col("zip").isNotNull()).distinct(),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark.sql(COMPUTE_REVENUE_FUNCTION)
    spark.sql(TOP_N_LOCATION_FUNCTION)


def sql_compute_revenue(spark: SparkSession, root: str) -> DataFrame:
    register_rental_sql(spark, load_tables(spark, root, TABLES))
    return spark.sql("SELECT compute_revenue(DATE '2025-01-01', DATE '2025-03-31') AS revenue")


def sql_top_n_location(spark: SparkSession, root: str) -> DataFrame:
    register_rental_sql(spark, load_tables(spark, root, TABLES))
    return spark.sql("SELECT * FROM top_n_location(10, DATE '2025-01-01', DATE '2025-03-31')")


# Plain SQL statements of the same results, over views named after the tables.
SQL_COMPUTE_REVENUE_SQL = revenue_jobs.COMPUTE_REVENUE_SQL
SQL_TOP_N_LOCATION_SQL = revenue_jobs.TOP_N_LOCATION_SQL
