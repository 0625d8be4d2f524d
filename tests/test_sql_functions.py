"""SQL functions agree with the DataFrame jobs and follow the null rules."""

import datetime as dt
import os

from fleetwise.operators import ranking, revenue
from fleetwise.plans.sql_functions import TABLES, register_rental_sql
from fleetwise.sources.tables import load_tables


def test_null_bound_gives_zero_and_null_n_keeps_all(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tables = load_tables(spark, root, TABLES)
    register_rental_sql(spark, tables)
    assert spark.sql("SELECT compute_revenue(NULL, DATE '2025-03-31') AS r").first()["r"] == 0
    assert spark.sql("SELECT count(*) AS n FROM bookings JOIN assigns USING (bid)").first()["n"] > 0
    n_offices = tables["locations"].select("zip").distinct().count()
    assert spark.sql("SELECT * FROM top_n_location(NULL, DATE '2025-01-01', DATE '2025-03-31')").count() == n_offices


def test_other_windows_match_dataframe_jobs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tables = load_tables(spark, root, TABLES)
    register_rental_sql(spark, tables)
    lo, hi = dt.date(2024, 6, 1), dt.date(2024, 8, 31)
    got = spark.sql("SELECT compute_revenue(DATE '2024-06-01', DATE '2024-08-31') AS r").first()["r"]
    assert got == revenue.compute_revenue(tables, lo, hi).first()["revenue"]
    got = sorted(tuple(r) for r in spark.sql("SELECT * FROM top_n_location(3, DATE '2024-06-01', DATE '2024-08-31')").collect())
    exp = sorted(tuple(r) for r in ranking.top_n_location(revenue.revenue_by_location(tables, lo, hi), 3).collect())
    assert got == exp
