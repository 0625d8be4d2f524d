"""Booking ingest from a file stream.

The table of current bookings, each with the rules it breaks, is partitioned by bid
range. Each micro-batch:

1. reads the current rows of the partitions its bids fall in, merges the
   batch into them (per bid, the row with the latest logged_at wins, so a
   late older version never replaces a newer one and a repeat changes
   nothing) and writes the result to a staging folder of its batch id;
2. judges those rows by the same rules as the batch ingest and overwrites just
   those partitions (Spark's dynamic partition overwrite). Valid bookings are
   those that break no rule, the quarantine the others. Keeping both in one table
   means every touched partition is rewritten, even one whose valid bookings all
   became invalid.

A batch thus rewrites only the partitions it touches; bids grow with booking
time, so new bookings land in the newest partitions and only amendments
reach older ones. A batch replayed after a restart merges the same rows into
partitions that may already hold them, which changes nothing, and rewrites
the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwise.operators import ingest
from fleetwise.schema import SCHEMAS
from fleetwise.sources.bookings import BIDS_PER_PARTITION, overwrite_partitions, stage_merged
from fleetwise.sources.tables import read_if_written


def ingest_bookings_stream(
    spark: SparkSession,
    source: str,
    tables: dict[str, DataFrame],
    out: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    bids_per_partition: int = BIDS_PER_PARTITION,
) -> StreamingQuery:
    """Start ingesting booking files under ``source``; tables holds renters, locations and car_models."""
    stream = spark.readStream.schema(SCHEMAS["bookings"]).option("maxFilesPerTrigger", files_per_trigger).parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merged = stage_merged(batch, f"{out}/judged", f"{out}/staging/batch_id={batch_id}", bids_per_partition)
        overwrite_partitions(ingest.judge_current_bookings(merged, tables), f"{out}/judged", bids_per_partition)

    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _judged(spark: SparkSession, out: str) -> DataFrame:
    df = read_if_written(spark, f"{out}/judged")
    if df is None:
        raise FileNotFoundError(f"no bookings ingested under {out}")
    return df


def valid_bookings(spark: SparkSession, out: str) -> DataFrame:
    """The valid current bookings as they stand."""
    return _judged(spark, out).where(F.size("rules") == 0).select(*SCHEMAS["bookings"].fieldNames())


def quarantined_bookings(spark: SparkSession, out: str) -> DataFrame:
    """The current bookings that break a rule, with the rules."""
    return _judged(spark, out).where(F.size("rules") > 0).select(*SCHEMAS["bookings"].fieldNames(), "rules")
