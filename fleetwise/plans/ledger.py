"""Jobs that write the booking ledger and repaired copies of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.functions.versions import current_bookings
from fleetwise.operators import ledger
from fleetwise.schema import SCHEMAS
from fleetwise.session import new_output_dir
from fleetwise.sources.tables import load_tables


def rental_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each booking's whole story in one wide table, written for other reports to read."""
    tables = load_tables(spark, root, ["bookings", "car_models", "assigns", "handover", "car_returns", "hires"])
    path = f"{out or new_output_dir(spark, 'rental_ledger')}/rental_ledger"
    ledger.rental_ledger(tables).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repair_text_links(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Broken links by text, after writing current bookings and assignments with the repaired values."""
    tables = load_tables(spark, root, ["bookings", "renters", "car_models", "assigns", "car_details"])
    out = out or new_output_dir(spark, "repair_text_links")
    ledger.broken_text_links(tables).write.mode("overwrite").parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    rows = {"bookings": current_bookings(tables["bookings"]), "assigns": tables["assigns"].distinct()}
    for name, df in rows.items():
        repaired = ledger.repair_rows(df, links, name).select(*SCHEMAS[name].fieldNames())
        repaired.write.mode("overwrite").parquet(f"{out}/{name}")
    text = [F.array_join(c, "|").alias(f"{name}_value") for c, name in (("stored", "stored"), ("repaired", "repaired"))]
    return links.select("table_name", "bid", "link", text[0], "n_matches", text[1])


# Plain SQL statements of the same results, over views named after the tables.

_CB = """cb AS (
  SELECT * FROM (SELECT DISTINCT * FROM bookings)
  QUALIFY row_number() OVER (PARTITION BY bid ORDER BY logged_at DESC) = 1
)"""

RENTAL_LEDGER_SQL = f"""
WITH {_CB}
SELECT b.bid, b.zip, b.email, b.brand, b.model, b.sdate, b.days, m.daily * b.days AS rent,
  a.plate, h.eid AS handover_eid, r.eid AS return_eid, r.cost,
  d.eid AS driver_eid, d.todate - d.fromdate + 1 AS hire_days, 10 * (d.todate - d.fromdate + 1) AS hire_income,
  CASE WHEN r.bid IS NOT NULL THEN 'returned' WHEN h.bid IS NOT NULL THEN 'handed_over'
       WHEN a.bid IS NOT NULL THEN 'assigned' ELSE 'booked' END AS stage
FROM cb b
LEFT JOIN (SELECT DISTINCT brand, model, daily FROM car_models) m ON m.brand = b.brand AND m.model = b.model
LEFT JOIN (SELECT DISTINCT * FROM assigns) a ON a.bid = b.bid
LEFT JOIN (SELECT DISTINCT * FROM handover) h ON h.bid = b.bid
LEFT JOIN (SELECT DISTINCT * FROM car_returns) r ON r.bid = b.bid
LEFT JOIN (SELECT DISTINCT * FROM hires) d ON d.bid = b.bid
"""

REPAIR_TEXT_LINKS_SQL = f"""
WITH {_CB},
links AS (
  SELECT 'bookings' AS table_name, bid, 'email' AS link, email AS v, lower(trim(email)) AS k FROM cb
  UNION ALL
  SELECT 'bookings', bid, 'model', brand || '|' || model, lower(trim(brand)) || '|' || lower(trim(model)) FROM cb
  UNION ALL
  SELECT DISTINCT 'assigns', bid, 'plate', plate, lower(trim(plate)) FROM assigns
),
parents AS (
  SELECT DISTINCT 'email' AS link, email AS v, lower(trim(email)) AS k FROM renters
  UNION ALL
  SELECT DISTINCT 'model', brand || '|' || model, lower(trim(brand)) || '|' || lower(trim(model)) FROM car_models
  UNION ALL
  SELECT DISTINCT 'plate', plate, lower(trim(plate)) FROM car_details
)
SELECT l.table_name, l.bid, l.link, l.v AS stored_value, count(p.v) AS n_matches,
  CASE WHEN count(p.v) = 1 THEN min(p.v) END AS repaired_value
FROM links l LEFT JOIN parents p ON p.link = l.link AND p.k = l.k
WHERE l.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parents q WHERE q.link = l.link AND q.v = l.v)
GROUP BY ALL
"""
