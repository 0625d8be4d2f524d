"""Daily all-or-nothing admission job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.functions.periods import utc_date
from fleetwise.operators import batches
from fleetwise.session import new_output_dir
from fleetwise.sources.tables import load_tables

TABLES = ["assigns", "handover", "hires", "bookings", "car_details", "employees", "drivers"]


def admit_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One outcome per day; the rows of accepted days are written as the new lifecycle tables.

    Rows of a rejected day are never written. Each table is written once,
    partitioned by day, from the days found accepted.
    """
    tables = load_tables(spark, root, TABLES)
    out = out or new_output_dir(spark, "admit_batch")
    batches.admit_batch(tables).write.mode("overwrite").parquet(f"{out}/days")
    days = spark.read.parquet(f"{out}/days")
    stored = days.where(F.col("accepted")).select("day")
    for name in ("assigns", "handover", "hires"):
        rows = tables[name].where(F.col("logged_at").isNotNull()).distinct().withColumn("day", utc_date("logged_at"))
        rows.join(stored, "day", "left_semi").write.mode("overwrite").partitionBy("day").parquet(f"{out}/{name}")
    return days
