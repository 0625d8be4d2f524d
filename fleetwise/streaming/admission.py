"""Admission of lifecycle rows arriving as a file stream.

The stream is read with the table's declared schema; each micro-batch is
replayed in arrival order against the rows admitted by earlier batches, as
:mod:`fleetwise.operators.admission` does for a whole table. The state is
the decision table itself, one folder per batch id:

- a batch reads only the folders of smaller batch ids, so a batch replayed
  after a restart never sees (or clashes with) its own earlier output;
- it overwrites its own folder, so the replay replaces a partial write;
- its rows are numbered after all rows decided before it, so the numbering
  and the decisions equal those of one replay of the whole table, provided
  the files arrive in arrival order.

Accepted and rejected rows are written to their own sinks per batch id too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwise.functions.keys import id_blocks, with_ids
from fleetwise.functions.versions import current_bookings
from fleetwise.operators import admission
from fleetwise.schema import SCHEMAS
from fleetwise.session import work_dir
from fleetwise.sources.tables import read_if_written

# table -> (replay function, columns of an admitted row)
REPLAYS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "assigns": (admission.admit_assignments, ["bid", "plate", "logged_at"]),
    "handover": (admission.admit_handovers, ["bid", "eid", "logged_at"]),
    "hires": (admission.admit_hires, ["bid", "eid", "fromdate", "todate", "ccnum", "logged_at"]),
}


def static_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The static tables plus ``current_bookings``, picked once when the stream starts.

    The rules read bookings through their current versions (and their bids,
    which are the same set), so this changes no result. The versions are
    written once to the work folder; micro-batches then join against them
    instead of picking versions from the raw table again.
    """
    out = dict(tables)
    if "bookings" in out:
        work_dir(out["bookings"].sparkSession)
        out["current_bookings"] = current_bookings(out["bookings"]).checkpoint()
        out["bookings"] = out["current_bookings"]
    return out


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of the per-batch folders under path, optionally only batch ids below ``before``."""
    df = read_if_written(spark, path)
    if df is not None and before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def admit_stream(
    spark: SparkSession,
    table: str,
    source: str,
    tables: dict[str, DataFrame],
    out: str,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start admitting the rows of ``table`` arriving as Parquet files under ``source``.

    ``tables`` holds the static tables the rules read. An admitted row keeps the days for
    which it was admitted. Runs until the files present are processed (availableNow);
    start it again to pick up new files.
    """
    replay, columns = REPLAYS[table]
    work_dir(spark)
    stream = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger).parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = read_batches(spark, f"{out}/decisions", before=batch_id)
        offset, prior = 0, None
        if done is not None:
            offset = done.count()
            prior = done.where(F.col("accepted"))
        blocks = id_blocks(batch, "bid")
        # the rules look up a batch's own bids only, so other rows leave before they are moved or sorted
        current = {name: with_ids(df, "bid", blocks) if name in ("bookings", "assigns") else df for name, df in tables.items()}
        current[table] = batch
        decided = replay(current, prior=prior, offset=offset)
        folder = f"batch_id={batch_id}"
        decided.write.mode("overwrite").parquet(f"{out}/decisions/{folder}")
        saved = spark.read.parquet(f"{out}/decisions/{folder}")
        saved.where(F.col("accepted")).select(*columns).write.mode("overwrite").parquet(f"{out}/accepted/{folder}")
        saved.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{out}/rejected/{folder}")

    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def decisions(spark: SparkSession, out: str) -> DataFrame:
    """Every decision made so far, one row per arrived row."""
    df = read_batches(spark, f"{out}/decisions")
    if df is None:
        raise FileNotFoundError(f"no decisions under {out}")
    return df.drop("batch_id", "sdate", "edate")
