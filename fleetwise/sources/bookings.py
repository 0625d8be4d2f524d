"""The stored table of current bookings, partitioned by bid range.

Bids grow with booking time, so new bookings land in the newest partitions and
only amendments reach older ones. A merge rewrites just the partitions its bids
fall in (Spark's dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.versions import latest_version
from fleetwise.schema import SCHEMAS
from fleetwise.sources.tables import read_if_written

BIDS_PER_PARTITION = 100_000


def overwrite_partitions(df: DataFrame, path: str, bids_per_partition: int = BIDS_PER_PARTITION) -> None:
    """Replace the bid ranges that df has rows in; each holds a bounded number of bids and is written by one task."""
    parts = df.withColumn("part", F.floor(F.col("bid") / F.lit(bids_per_partition))).repartition("part")
    parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)


def stage_merged(updates: DataFrame, path: str, staging: str, bids_per_partition: int = BIDS_PER_PARTITION) -> DataFrame:
    """Booking versions merged with the rows of the partitions they touch in the table at path.

    Per bid, the row with the latest logged_at wins, so an older version never
    replaces a newer one and a repeat changes nothing. The merged rows are written
    to the folder ``staging``, as a table can't be overwritten while it is read.
    """
    spark = updates.sparkSession
    columns = SCHEMAS["bookings"].fieldNames()
    rows = updates.select(*columns)
    stored = read_if_written(spark, path)
    if stored is not None:
        touched = updates.select(F.floor(F.col("bid") / F.lit(bids_per_partition)).alias("part")).distinct()
        rows = rows.unionByName(stored.join(touched, stored["part"].eqNullSafe(touched["part"]), "left_semi").select(*columns))
    latest_version(rows, ["bid"]).write.mode("overwrite").parquet(staging)
    return spark.read.schema(SCHEMAS["bookings"]).parquet(staging)


def merge_bookings(updates: DataFrame, path: str, staging: str, bids_per_partition: int = BIDS_PER_PARTITION) -> DataFrame:
    """Merge booking versions into the table at path; returns all rows of the partitions it touched."""
    staged = stage_merged(updates, path, staging, bids_per_partition)
    overwrite_partitions(staged, path, bids_per_partition)
    return staged
