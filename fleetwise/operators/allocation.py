"""Allocation of cars to pending bookings.

A pending booking is a current booking with a start day and no assignment.
A booking can only take a car of its own pool (brand, model, office), and
first-fit in ascending bid only makes earlier bookings block later ones that
share a day, so the work splits into independent groups:

- per pool, the pending periods are cut into segments at days that no
  pending booking spans (a running maximum of end days over the periods
  sorted by start, taken per start month and carried across months);
  bookings of different segments never compete;
- each (pool, segment) gets its bookings, the pool's cars and the stored
  occupied periods of those cars that reach into the segment, and runs
  first-fit in a pandas function. Only keys and days cross to Python, and
  segments are grouped into hash buckets (one per shuffle partition) so one
  Python call serves many segments. Each car's occupied days are kept as
  sorted disjoint periods, so testing a car is one binary search.

Bookings with an empty period (days <= 0 or unknown) share no day with
anything, so they take the pool's first car without entering the groups.
Plates are compared in binary order, which for Python strings is code point
order, the same as UTF-8 byte order.
"""

from __future__ import annotations

import bisect
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions.periods import booking_end
from fleetwise.functions.versions import current_bookings
from fleetwise.operators.intervals import overlap_pairs

POOL = ["brand", "model", "zip"]


def pending_bookings(tables: dict[str, DataFrame]) -> DataFrame:
    """Current bookings with a start day and no assignment row, with their last day."""
    assigned = tables["assigns"].select("bid").where(F.col("bid").isNotNull()).distinct()
    cb = current_bookings(tables["bookings"], ["sdate", "days", *POOL]).where(F.col("sdate").isNotNull())
    return cb.join(assigned, "bid", "left_anti").withColumn("edate", booking_end())


def pool_cars(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct cars with their pool; a car with a null pool column is in no pool."""
    return tables["car_details"].select("plate", *POOL).dropna().distinct()


def occupied_periods(tables: dict[str, DataFrame]) -> DataFrame:
    """(plate, sdate, edate) of stored assignments whose booking is current and has a non-empty period."""
    cb = current_bookings(tables["bookings"], ["sdate", "days"]).where(F.col("sdate").isNotNull())
    cb = cb.withColumn("edate", booking_end()).where(F.col("edate") >= F.col("sdate"))
    a = tables["assigns"].select("bid", "plate").where(F.col("plate").isNotNull()).distinct()
    return a.join(cb.select("bid", "sdate", "edate"), "bid").select("plate", "sdate", "edate")


def available_cars(tables: dict[str, DataFrame]) -> DataFrame:
    """(bid, plate) for every pool car no stored assignment occupies during the pending period."""
    pending = pending_bookings(tables)
    cand = pending.join(pool_cars(tables), POOL).select("bid", "plate", "sdate", "edate")
    busy = overlap_pairs(cand, "plate", "bid", "sdate", "edate", rule="share_day", other=occupied_periods(tables))
    busy = busy.select(F.col("l_bid").alias("bid"), F.col("l_plate").alias("plate")).distinct()
    return cand.select("bid", "plate").join(busy, ["bid", "plate"], "left_anti")


def _merged(periods: list[tuple]) -> tuple[list, list]:
    """Sorted, disjoint (starts, ends) covering the given closed periods."""
    starts, ends = [], []
    for a, b in sorted(periods):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


def _fit_segment(rows: list[tuple], plates: list[str], busy: dict[str, list]) -> list[tuple]:
    """First-fit in ascending bid for one (pool, segment): [(bid, plate)]."""
    free = {p: _merged(busy.get(p, [])) for p in plates}
    out = []
    for bid, s, e in sorted(rows):
        for p in plates:
            starts, ends = free[p]
            i = bisect.bisect_right(starts, e) - 1
            # periods are disjoint and sorted, so only the last one starting by e can reach s
            if i >= 0 and ends[i] >= s:
                continue
            starts.insert(i + 1, s)
            ends.insert(i + 1, e)
            out.append((bid, p))
            break
    return out


def _first_fit(key, bookings: pd.DataFrame, cars: pd.DataFrame) -> pd.DataFrame:
    """First-fit for every (pool, segment) of one hash bucket, in plain Python over column values."""
    plates_of: dict[int, set] = defaultdict(set)
    busy_of: dict[int, dict[str, list]] = defaultdict(lambda: defaultdict(list))
    for k, p, a, b, kind in zip(cars["seg_key"], cars["plate"], cars["sdate"], cars["edate"], cars["kind"]):
        if kind == "car":
            plates_of[k].add(p)
        else:
            busy_of[k][p].append((a, b))
    todo: dict[int, list] = defaultdict(list)
    for k, bid, s, e in zip(bookings["seg_key"], bookings["bid"], bookings["sdate"], bookings["edate"]):
        todo[k].append((bid, s, e))
    out = []
    for k, rows in todo.items():
        out += _fit_segment(rows, sorted(plates_of.get(k, ())), busy_of.get(k, {}))
    return pd.DataFrame({
        "bid": pd.Series([b for b, _ in out], dtype="int64"),
        "plate": pd.Series([p for _, p in out], dtype="object"),
    })


def segments(live: DataFrame) -> DataFrame:
    """Adds ``seg``: the bid that starts the row's segment of chained periods in its pool.

    A segment starts at a booking that begins after every earlier booking of
    the pool (in start order) has ended. The running maximum of end days is
    taken in two levels so that a busy pool is not sorted in one task: inside
    (pool, start month) buckets, then carried across the pool's months (a
    handful of rows per pool) and joined back.
    """
    live = live.withColumn("_month", F.trunc("sdate", "month"))
    in_month = Window.partitionBy("pool", "_month").orderBy("sdate", "bid")
    months = Window.partitionBy("pool").orderBy("_month")
    local = live.withColumn("_reach", F.max("edate").over(in_month.rowsBetween(Window.unboundedPreceding, -1)))
    per_month = live.groupBy("pool", "_month").agg(F.max("edate").alias("_month_end"))
    carried = per_month.select(
        "pool", "_month", F.max("_month_end").over(months.rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    )
    reach = F.greatest(F.col("_reach"), F.col("_before"))
    flagged = local.join(carried, ["pool", "_month"]).withColumn(
        "_start", F.when(reach.isNull() | (F.col("sdate") > reach), F.col("bid"))
    ).checkpoint()
    seg_here = F.last("_start", ignorenulls=True).over(in_month.rowsBetween(Window.unboundedPreceding, 0))
    last_start = flagged.groupBy("pool", "_month").agg(
        F.max_by("_start", F.when(F.col("_start").isNotNull(), F.struct("sdate", "bid"))).alias("_month_last")
    )
    carried_start = last_start.select(
        "pool", "_month",
        F.last("_month_last", ignorenulls=True).over(months.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_start"),
    )
    out = flagged.withColumn("_seg_here", seg_here).join(carried_start, ["pool", "_month"])
    return out.select("bid", "sdate", "edate", "pool", F.coalesce("_seg_here", "_prev_start").alias("seg"))


def auto_assign(tables: dict[str, DataFrame], pending: DataFrame | None = None, occupied: DataFrame | None = None) -> DataFrame:
    """(bid, plate) new assignments made by first-fit in ascending bid.

    Serves all pending bookings around all stored assignments, unless the caller gives the
    bookings to serve (as :func:`pending_bookings`) or the periods in which cars are taken.
    """
    pending = pending_bookings(tables) if pending is None else pending
    occupied = occupied_periods(tables) if occupied is None else occupied
    cars = pool_cars(tables)
    # empty or unknown periods block nothing and are blocked by nothing
    empty = pending.where(F.col("edate").isNull() | (F.col("edate") < F.col("sdate")))
    first_car = cars.groupBy(*POOL).agg(F.min("plate").alias("plate"))
    direct = empty.join(first_car, POOL).select("bid", "plate")

    # rows carry their pool's number instead of its names
    pools = cars.select(*POOL).distinct().withColumn("pool", F.monotonically_increasing_id()).checkpoint()
    live = pending.where(F.col("edate") >= F.col("sdate")).join(pools, POOL).select("bid", "sdate", "edate", "pool")
    seg = segments(live).checkpoint()
    bounds = seg.groupBy("pool", "seg").agg(F.min("sdate").alias("sdate"), F.max("edate").alias("edate")).checkpoint()

    car_rows = cars.join(pools, POOL).select("plate", "pool")
    occ = occupied.join(car_rows, "plate")
    hit = overlap_pairs(bounds, "pool", "seg", "sdate", "edate", rule="share_day", other=occ)
    busy = hit.select(
        F.col("l_pool").alias("pool"), F.col("l_seg").alias("seg"), F.col("r_plate").alias("plate"),
        F.col("r_sdate").alias("sdate"), F.col("r_edate").alias("edate"), F.lit("busy").alias("kind"),
    )
    seg_cars = bounds.select("pool", "seg").toDF("pool", "seg").join(car_rows, "pool").select(
        "pool", "seg", "plate", F.lit(None).cast("date").alias("sdate"), F.lit(None).cast("date").alias("edate"),
        F.lit("car").alias("kind"),
    )
    # many segments share one Python call: groups are hash buckets of (pool, segment)
    buckets = int(tables["bookings"].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seg_key = F.xxhash64("pool", "seg")
    bucket = F.pmod(seg_key, F.lit(buckets))
    left = seg.select(seg_key.alias("seg_key"), bucket.alias("bucket"), "bid", "sdate", "edate")
    right = seg_cars.unionByName(busy).toDF(*seg_cars.columns)
    right = right.select(seg_key.alias("seg_key"), bucket.alias("bucket"), "plate", "sdate", "edate", "kind")
    fitted = left.groupBy("bucket").cogroup(right.groupBy("bucket")).applyInPandas(_first_fit, "bid long, plate string")
    return direct.unionByName(fitted)


def displaced_bookings(tables: dict[str, DataFrame], decisions: DataFrame) -> DataFrame:
    """Bookings whose stored assignments were all rejected and whose keys were not handed over.

    ``decisions`` are those of the assignment replay, with each booking's days. Returns bid, old_plate and reason; of
    several rejected rows the first to arrive counts.
    """
    first = F.min_by(F.struct("plate", "reason"), "seq")
    rejected = decisions.where("NOT accepted AND bid IS NOT NULL AND sdate IS NOT NULL").groupBy("bid").agg(first.alias("_first"))
    out = rejected.join(decisions.where("accepted"), "bid", "left_anti").join(tables["handover"], "bid", "left_anti")
    return out.select("bid", F.col("_first.plate").alias("old_plate"), F.col("_first.reason").alias("reason"))


def reassign_cars(tables: dict[str, DataFrame], displaced: DataFrame, decisions: DataFrame) -> DataFrame:
    """Displaced bookings with the car each gets instead, null where none is free.

    All of them give up their cars before the first gets another; every other stored
    assignment keeps its car, even if it was rejected. ``decisions`` tell the days for which
    stored assignments take their cars.
    """
    bids = displaced.select("bid")
    pending = current_bookings(tables["bookings"].join(bids, "bid", "left_semi"), ["sdate", "days", *POOL]).withColumn("edate", booking_end())
    kept = decisions.where("plate IS NOT NULL AND edate >= sdate").join(bids, "bid", "left_anti").select("plate", "sdate", "edate")
    new = auto_assign(tables, pending, kept).withColumnRenamed("plate", "new_plate")
    return displaced.join(new, "bid", "left").select("bid", "old_plate", "reason", "new_plate")


def allocation_shortfall(tables: dict[str, DataFrame], assigned: DataFrame) -> DataFrame:
    """Pending bookings left without a car by ``assigned``, with the reason."""
    pending = pending_bookings(tables)
    left = pending.join(assigned.select("bid"), "bid", "left_anti")
    pools = pool_cars(tables).select(*POOL).distinct().withColumn("_has_car", F.lit(True))
    out = left.join(pools, POOL, "left")
    reason = F.when(F.col("_has_car").isNull(), F.lit("no_car_in_pool")).otherwise(F.lit("all_cars_busy"))
    return out.select("bid", "brand", "model", "zip", "sdate", "days", reason.alias("reason"))
