"""Office revenue for a report window, kept up to date from assignment and hire streams.

Both streams are unioned into one and handled per micro-batch. Revenue is
additive once repeats are removed, so each batch only adds the contribution
of what it brings that earlier batches did not:

- rent of bookings assigned for the first time (at the booking's office),
- 100 per car used for the first time in the window (at the car's office),
- hire income of hire rows not seen before (at the driver's office).

The state (bids assigned, cars used, hire rows seen) and the per-office
deltas are written per batch id; a batch reads only smaller batch ids and
overwrites its own folders, so a replay after a restart neither loses nor
double counts. The revenue table after a batch is the offices joined to the
sum of all deltas so far, a table of one row per office.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwise.functions.versions import car_zips, employee_zips
from fleetwise.operators import revenue
from fleetwise.schema import SCHEMAS, TOTAL
from fleetwise.streaming.admission import read_batches, static_tables

HIRE_COLUMNS = ["bid", "eid", "fromdate", "todate", "ccnum", "logged_at"]


def _unseen(new: DataFrame, seen: DataFrame | None, cols: list[str]) -> DataFrame:
    new = new.select(*cols).distinct()
    if seen is None:
        return new
    seen = seen.select(*[F.col(c).alias(f"_s_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in cols])
    return new.join(seen, cond, "left_anti")


def revenue_stream(
    spark: SparkSession,
    assigns_source: str,
    hires_source: str,
    tables: dict[str, DataFrame],
    lo,
    hi,
    out: str,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start updating office revenue for lo .. hi from the two file streams.

    tables: locations, bookings, car_models, employees, car_details (static).
    """
    a = spark.readStream.schema(SCHEMAS["assigns"]).option("maxFilesPerTrigger", files_per_trigger).parquet(assigns_source)
    h = spark.readStream.schema(SCHEMAS["hires"]).option("maxFilesPerTrigger", files_per_trigger).parquet(hires_source)
    both = a.select(
        F.lit("a").alias("kind"), "bid", "plate", *[F.lit(None).cast(SCHEMAS["hires"][c].dataType).alias(c) for c in HIRE_COLUMNS[1:]]
    ).unionByName(h.select(F.lit("h").alias("kind"), F.lit(None).cast("string").alias("plate"), *HIRE_COLUMNS))
    tables = static_tables(tables)
    window_bookings = revenue.window_bookings(tables, lo, hi).checkpoint()

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = {n: read_batches(spark, f"{out}/{n}", before=batch_id) for n in ("bids", "plates", "hire_rows", "deltas")}
        pairs = batch.where(F.col("kind") == "a").select("bid", "plate").where(F.col("bid").isNotNull()).distinct()
        new_bids = _unseen(pairs.select("bid"), state["bids"], ["bid"])
        used = pairs.join(window_bookings.select("bid"), "bid", "left_semi").select("plate").where(F.col("plate").isNotNull())
        new_plates = _unseen(used, state["plates"], ["plate"])
        hires = batch.where(F.col("kind") == "h").select(*HIRE_COLUMNS)
        hires = hires.where((F.col("fromdate") <= F.lit(hi)) & (F.col("todate") >= F.lit(lo)))
        new_hires = _unseen(hires, state["hire_rows"], HIRE_COLUMNS)

        folder = f"batch_id={batch_id}"
        for name, df in (("bids", new_bids), ("plates", new_plates), ("hire_rows", new_hires)):
            df.write.mode("overwrite").parquet(f"{out}/{name}/{folder}")
        bids = spark.read.parquet(f"{out}/bids/{folder}")
        plates = spark.read.parquet(f"{out}/plates/{folder}")
        hire_rows = spark.read.parquet(f"{out}/hire_rows/{folder}")

        rent = revenue.priced_bookings(window_bookings.join(bids, "bid", "left_semi"), dict(tables, assigns=bids))
        rent = rent.select("zip", F.col("rent").cast(TOTAL).alias("amount"))
        hire = hire_rows.join(employee_zips(tables["employees"]), "eid").select(
            "zip", (F.datediff("todate", "fromdate") + 1).alias("_d")
        ).select("zip", (F.col("_d") * F.lit(revenue.HIRE_RATE)).cast(TOTAL).alias("amount"))
        cost = plates.join(car_zips(tables["car_details"]), "plate").select(
            "zip", F.lit(-revenue.PER_CAR).cast(TOTAL).alias("amount")
        )
        delta = rent.unionByName(hire).unionByName(cost).groupBy("zip").agg(F.sum("amount").cast(TOTAL).alias("amount"))
        delta.write.mode("overwrite").parquet(f"{out}/deltas/{folder}")
        deltas = read_batches(spark, f"{out}/deltas", before=batch_id + 1)
        office_revenue(tables, deltas).write.mode("overwrite").parquet(f"{out}/revenue/{folder}")

    return (
        both.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def office_revenue(tables: dict[str, DataFrame], deltas: DataFrame) -> DataFrame:
    """(zip, lname, revenue) for every office from the summed deltas."""
    per_zip = deltas.groupBy("zip").agg(F.sum("amount").cast(TOTAL).alias("revenue"))
    joined = revenue.offices(tables).join(per_zip, "zip", "left")
    return joined.select("zip", "lname", F.coalesce("revenue", F.lit(0).cast(TOTAL)).cast(TOTAL).alias("revenue"))


def latest_revenue(spark: SparkSession, out: str) -> DataFrame:
    df = read_batches(spark, f"{out}/revenue")
    if df is None:
        raise FileNotFoundError(f"no batches under {out}")
    last = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == last).drop("batch_id")
