"""Operational reports over the lifecycle tables.

All of them are grouped aggregates, semi/anti joins or windows over bounded
groups; none collects rows to the driver. Per-key orderings (a car's
consecutive bookings) are computed inside (key, month) buckets and stitched
across buckets, so a busy car never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions.periods import active_on, as_date, booking_end, hire_days, overlapping, utc_date
from fleetwise.functions.versions import (
    assigned_bids,
    car_pools,
    car_zips,
    current_bookings,
    current_bookings_where,
    employee_zips,
    model_prices,
)
from fleetwise.operators.intervals import day_coverage
from fleetwise.operators.revenue import offices, priced_bookings
from fleetwise.schema import KEYS, MONEY, TOTAL


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(TOTAL)).cast(TOTAL)


def active_rentals_on_day(tables: dict[str, DataFrame], day) -> DataFrame:
    """Assigned current bookings whose period contains the day, with their car."""
    cb = current_bookings_where(tables["bookings"], lambda b: active_on(b, day), ["zip", "sdate", "days"])
    a = tables["assigns"].select("bid", "plate").distinct()
    return cb.join(a, "bid").select("bid", "plate", "zip", "sdate", "days")


def idle_cars(tables: dict[str, DataFrame], lo, hi) -> DataFrame:
    """Cars that no assigned booking used during lo .. hi."""
    win = current_bookings_where(tables["bookings"], lambda b: overlapping(b, lo, hi), ["sdate", "days"]).select("bid")
    used = tables["assigns"].select("bid", "plate").join(win, "bid", "left_semi").select("plate")
    return car_pools(tables["car_details"]).join(used, "plate", "left_anti").select("plate", "brand", "model", "zip")


def next_in_order(df: DataFrame, key: str, order: list[str], bucket: Column, fields: list[str]) -> DataFrame:
    """Adds next_<field> columns: the following row of the same key in ``order``.

    Rows are ordered inside (key, bucket) groups; the last row of a bucket
    takes the first row of the key's next non-empty bucket. The bucket must
    be monotone in the ordering (for example the month of a date that leads
    the order).
    """
    df = df.withColumn("_bucket", bucket)
    packed = F.struct(*[F.col(c) for c in order + [f for f in fields if f not in order]])
    w1 = Window.partitionBy(key, "_bucket").orderBy(*order)
    inner = df.withColumn("_next", F.lead(packed).over(w1))
    firsts = df.groupBy(key, "_bucket").agg(F.min(packed).alias("_first"))
    w2 = Window.partitionBy(key).orderBy("_bucket")
    follow = firsts.withColumn("_follow", F.lead("_first").over(w2)).select(key, "_bucket", "_follow")
    joined = inner.join(follow, [key, "_bucket"], "left")
    nxt = F.coalesce(F.col("_next"), F.col("_follow"))
    out = joined
    for f in fields:
        out = out.withColumn(f"next_{f}", nxt.getField(f))
    return out.drop("_bucket", "_next", "_follow")


def car_turnaround_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Idle days between each car's consecutive assigned bookings (negative = overlap)."""
    a = tables["assigns"].select("bid", "plate").distinct()
    cb = current_bookings(tables["bookings"]).where(F.col("sdate").isNotNull()).select("bid", "sdate", "days")
    rows = a.join(cb, "bid")
    nxt = next_in_order(rows, "plate", ["sdate", "bid"], F.trunc("sdate", "month"), ["sdate", "bid"])
    gap = F.datediff(F.col("next_sdate"), booking_end()) - 1
    return nxt.where(F.col("next_bid").isNotNull()).select(
        "plate", "bid", "next_bid", gap.cast("int").alias("gap_days")
    )


def driver_utilisation(tables: dict[str, DataFrame], year: int = 2025) -> DataFrame:
    """Distinct hired days per driver and month of the year."""
    lo, hi = dt.date(year, 1, 1), dt.date(year, 12, 31)
    h = tables["hires"].select("eid", "fromdate", "todate").distinct()
    h = h.where((F.col("fromdate") <= F.lit(hi)) & (F.col("todate") >= F.lit(lo)))
    clipped = h.select(
        "eid", F.greatest("fromdate", F.lit(lo)).alias("s"), F.least("todate", F.lit(hi)).alias("e")
    )
    days = day_coverage(clipped, "s", "e", ["eid"])
    return days.groupBy("eid", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("hired_days")
    )


def daily_fleet_utilisation(tables: dict[str, DataFrame], lo, hi) -> DataFrame:
    """Per office and day: cars parked there, cars out on rent, and their ratio."""
    lo_d, hi_d = as_date(lo), as_date(hi)
    cars = car_zips(tables["car_details"])
    fleet = cars.groupBy("zip").agg(F.countDistinct("plate").alias("cars"))
    cb = current_bookings_where(tables["bookings"], lambda b: overlapping(b, lo, hi), ["sdate", "days"]).where(F.col("days") > 0)
    clipped = cb.select("bid", F.greatest("sdate", lo_d).alias("s"), F.least(booking_end(), hi_d).alias("e"))
    assigned = tables["assigns"].select("bid", "plate").distinct().join(clipped, "bid")
    out_days = day_coverage(assigned, "s", "e", ["plate"])
    on_rent = out_days.join(cars, "plate").groupBy("zip", "day").agg(F.countDistinct("plate").alias("on_rent"))
    grid = offices(tables).select("zip").distinct().select("zip", F.explode(F.sequence(lo_d, hi_d)).alias("day"))
    out = grid.join(fleet, "zip", "left").join(on_rent, ["zip", "day"], "left")
    cars_c = F.coalesce("cars", F.lit(0)).cast("long")
    rent_c = F.coalesce("on_rent", F.lit(0)).cast("long")
    return out.select(
        "zip",
        "day",
        cars_c.alias("cars"),
        rent_c.alias("on_rent"),
        F.when(cars_c > 0, rent_c / cars_c).cast("double").alias("utilisation"),
    )


def lifecycle_funnel(tables: dict[str, DataFrame]) -> DataFrame:
    """Per office, current bookings and how many reached each lifecycle step."""
    steps = [("assigns", "assigned"), ("handover", "handed_over"), ("car_returns", "returned"), ("hires", "hired")]
    marks = reduce(
        lambda a, b: a.unionByName(b),
        [tables[t].select("bid", F.lit(s).alias("step")).where(F.col("bid").isNotNull()) for t, s in steps],
    ).distinct()
    cb = current_bookings(tables["bookings"], ["bid", "zip"]).select("bid", "zip")
    reached = cb.join(marks, "bid").groupBy("zip").agg(
        *[F.sum(F.when(F.col("step") == s, 1).otherwise(0)).cast("long").alias(s) for _, s in steps]
    )
    base = cb.groupBy("zip").agg(F.count(F.lit(1)).alias("n_bookings"))
    out = base.join(reached, "zip", "left")
    return out.select("zip", "n_bookings", *[F.coalesce(s, F.lit(0)).cast("long").alias(s) for _, s in steps])


def renter_spend(tables: dict[str, DataFrame]) -> DataFrame:
    """Per renter email: bookings, assigned bookings, rental income, first and last start."""
    cb = current_bookings(tables["bookings"]).where(F.col("email").isNotNull())
    flagged = cb.join(assigned_bids(tables["assigns"]).withColumn("_a", F.lit(1)), "bid", "left")
    priced = flagged.join(model_prices(tables["car_models"]).select("brand", "model", "daily"), ["brand", "model"], "left")
    rent = F.when(F.col("_a").isNotNull(), F.col("daily") * F.col("days"))
    return priced.groupBy("email").agg(
        F.count(F.lit(1)).alias("n_bookings"),
        F.count("_a").alias("n_assigned"),
        _zero(F.sum(rent.cast(TOTAL))).alias("rental_income"),
        F.min("sdate").alias("first_sdate"),
        F.max("sdate").alias("last_sdate"),
    )


def cross_location_hires(tables: dict[str, DataFrame]) -> DataFrame:
    """Hires whose driver is based at another office than the booking's."""
    h = tables["hires"].select("bid", "eid", "fromdate", "todate").distinct()
    cb = current_bookings(tables["bookings"], ["bid", "zip"]).select("bid", F.col("zip").alias("booking_zip"))
    emp = employee_zips(tables["employees"]).withColumnRenamed("zip", "driver_zip")
    out = h.join(cb, "bid").join(emp, "eid").where(F.col("booking_zip") != F.col("driver_zip"))
    return out.select("bid", "eid", "booking_zip", "driver_zip", hire_days().cast("int").alias("hire_days"))


def late_arriving_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Assignments logged after the rental began and hires logged after they ended."""
    cb = current_bookings(tables["bookings"]).where(F.col("sdate").isNotNull()).select("bid", "sdate")
    a = tables["assigns"].select("bid", "logged_at").distinct().join(cb, "bid")
    a = a.select(F.lit("assigns").alias("table_name"), "bid", "logged_at", F.col("sdate").alias("event_date"))
    h = tables["hires"].select("bid", "logged_at", F.col("todate").alias("event_date")).distinct()
    h = h.select(F.lit("hires").alias("table_name"), "bid", "logged_at", "event_date")
    both = a.unionByName(h).withColumn("days_late", F.datediff(utc_date("logged_at"), F.col("event_date")).cast("int"))
    return both.where(F.col("days_late") >= 1)


def overdue_returns(tables: dict[str, DataFrame], as_of) -> DataFrame:
    """Handed-over cars without a return whose booking ended before as_of."""
    handed = tables["handover"].select("bid").where(F.col("bid").isNotNull()).distinct()
    open_ = handed.join(tables["car_returns"].select("bid"), "bid", "left_anti")
    cb = current_bookings(tables["bookings"]).where(F.col("sdate").isNotNull())
    out = open_.join(cb, "bid").withColumn("last_day", booking_end())
    out = out.where(F.col("last_day") < as_date(as_of))
    return out.select("bid", "zip", "last_day", F.datediff(as_date(as_of), F.col("last_day")).cast("int").alias("days_overdue"))


def settlement_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Charges, refunds and net of recorded returns per office and month."""
    r = tables["car_returns"].distinct()
    cb = current_bookings(tables["bookings"], ["bid", "zip"]).select("bid", "zip")
    rows = r.join(cb, "bid").withColumn("month", F.trunc(utc_date("logged_at"), "month"))
    cost = F.col("cost").cast(TOTAL)
    return rows.groupBy("zip", "month").agg(
        F.count(F.lit(1)).alias("n_returns"),
        _zero(F.sum(F.when(cost > 0, cost))).alias("charged"),
        _zero(F.sum(F.when(cost < 0, -cost))).alias("refunded"),
        _zero(F.sum(cost)).alias("net"),
    )


def settled_cost(daily: Column, days: Column, deposit: Column) -> Column:
    """daily x days - deposit, rounded to a whole number with halves away from zero."""
    return F.round(daily * days - deposit, 0).cast(MONEY)


def reconcile_return_costs(tables: dict[str, DataFrame]) -> DataFrame:
    """Recorded returns whose cost disagrees with the price rule, or cannot be checked."""
    r = tables["car_returns"].select("bid", "cost").distinct()
    cb = current_bookings(tables["bookings"], ["bid", "days", "brand", "model"]).select("bid", "days", "brand", "model")
    priced = r.join(cb, "bid", "left").join(model_prices(tables["car_models"]), ["brand", "model"], "left")
    expected = settled_cost(F.col("daily"), F.col("days"), F.col("deposit"))
    out = priced.select("bid", F.col("cost").alias("stored_cost"), expected.alias("expected_cost"))
    return out.where(F.col("expected_cost").isNull() | (F.col("stored_cost") != F.col("expected_cost")))


def pool_demand_supply(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (brand, model, zip): cars on hand, assigned and pending current bookings."""
    pool = ["brand", "model", "zip"]
    cars = car_pools(tables["car_details"]).groupBy(*pool).agg(F.countDistinct("plate").alias("cars"))
    cb = current_bookings(tables["bookings"]).select("bid", *pool)
    flagged = cb.join(assigned_bids(tables["assigns"]).withColumn("_a", F.lit(1)), "bid", "left")
    demand = flagged.groupBy(*pool).agg(
        F.count("_a").alias("assigned"), F.sum(F.when(F.col("_a").isNull(), 1).otherwise(0)).alias("pending")
    )
    out = cars.join(demand, pool, "full_outer")
    return out.select(
        *pool,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["cars", "assigned", "pending"]],
    )


def repeated_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, and keys held by more than one distinct row.

    One chain of aggregates per table: distinct rows with their multiplicity,
    then per key the number of distinct rows, then the totals.
    """
    frames = []
    for name, df in tables.items():
        keys = KEYS[name]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = copies.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nd"), F.sum("_copies").alias("_nr"))
        known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        totals = per_key.agg(
            F.coalesce(F.sum("_nr"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum("_nd"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.count(F.when(known & (F.col("_nd") > 1), 1)).alias("repeated_keys"),
        )
        frames.append(totals.select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "repeated_keys"))
    return reduce(lambda a, b: a.unionByName(b), frames)


# Approximate reports: sketches with a stated error, for fleets too large to count exactly.


def approx_fleet_cost_by_location(tables: dict[str, DataFrame], lo, hi, per_car: int = 100, rsd: float = 0.01) -> DataFrame:
    """100 x approximate distinct cars used per office in the window (HyperLogLog++)."""
    win = current_bookings_where(tables["bookings"], lambda b: overlapping(b, lo, hi), ["sdate", "days"]).select("bid")
    used = tables["assigns"].select("bid", "plate").join(win, "bid", "left_semi").select("plate")
    at = used.join(car_zips(tables["car_details"]), "plate")
    per = at.groupBy("zip").agg(F.approx_count_distinct("plate", rsd).alias("n"))
    out = offices(tables).select("zip").distinct().join(per, "zip", "left")
    return out.select("zip", (F.coalesce("n", F.lit(0)) * F.lit(per_car)).cast("double").alias("approx_fleet_cost"))


def approx_distinct_renters(tables: dict[str, DataFrame], year: int = 2025, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct renter emails per office among bookings starting in the year."""
    lo, hi = dt.date(year, 1, 1), dt.date(year, 12, 31)
    started = F.col("sdate").between(F.lit(lo), F.lit(hi))
    cb = current_bookings_where(tables["bookings"], lambda b: b.where(started), ["sdate", "zip", "email"])
    return cb.groupBy("zip").agg(F.approx_count_distinct("email", rsd).cast("double").alias("approx_renters"))


def approx_booking_value_quantiles(tables: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of booking value (daily x days) per office."""
    items = priced_bookings(current_bookings(tables["bookings"]), tables)
    q = F.percentile_approx(F.col("rent").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = items.groupBy("zip").agg(q.alias("_q"))
    return per.select("zip", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def driver_hire_income(tables: dict[str, DataFrame], lo, hi, rate: int = 10) -> DataFrame:
    """Per driver: hires overlapping the window, hired days and hire income, with the driver's office.

    The same rules as the company's driver income: distinct hire rows, counted
    in full when they overlap the window.
    """
    hires = tables["hires"].distinct()
    hit = hires.where((F.col("fromdate") <= as_date(hi)) & (F.col("todate") >= as_date(lo)))
    per = hit.join(employee_zips(tables["employees"]), "eid", "left").withColumn("_d", hire_days())
    return per.groupBy("eid", "zip").agg(
        F.count(F.lit(1)).alias("n_hires"),
        F.sum("_d").cast("long").alias("hired_days"),
        (F.sum("_d") * F.lit(rate)).cast(TOTAL).alias("hire_income"),
    )


def booking_amendments(tables: dict[str, DataFrame]) -> DataFrame:
    """Bookings delivered in more than one version, and which fields the versions changed.

    A field counts as changed when the versions hold more than one value of
    it, a null counting as a value. Grouping is per bid, so a booking's
    versions are combined map-side before the shuffle.
    """
    b = tables["bookings"].where(F.col("bid").isNotNull()).distinct()

    def changed(*cols: str) -> Column:
        return F.count_distinct(F.struct(*cols)) > 1

    per = b.groupBy("bid").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        changed("sdate").alias("sdate_changed"),
        changed("days").alias("days_changed"),
        changed("brand", "model").alias("model_changed"),
        changed("zip").alias("zip_changed"),
    )
    return per.where(F.col("n_versions") > 1)


def cross_office_returns(tables: dict[str, DataFrame]) -> DataFrame:
    """Returns taken by staff of another office than the staff who handed the keys over.

    Any employee may take a return, so this is not a violation: it shows
    where cars are brought back to a different office than they left from.
    Offices are the employees' offices; unknown employees are left out.
    """
    ret = tables["car_returns"].select("bid", F.col("eid").alias("return_eid")).distinct()
    hand = tables["handover"].select("bid", F.col("eid").alias("handover_eid")).distinct()
    emp = employee_zips(tables["employees"])
    out = (
        ret.join(hand, "bid")
        .join(emp.select(F.col("eid").alias("return_eid"), F.col("zip").alias("return_zip")), "return_eid")
        .join(emp.select(F.col("eid").alias("handover_eid"), F.col("zip").alias("handover_zip")), "handover_eid")
    )
    return out.where(F.col("return_zip") != F.col("handover_zip")).select(
        "bid", "handover_eid", "handover_zip", "return_eid", "return_zip"
    )


def office_return_flows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per month of return: cars handed over at one office and returned at another (or the same).

    The offices are those of the handover and return employees; the month is
    the UTC month the return was recorded. Exact repeats count once; a return
    whose employees are unknown is left out. Counting is a grouped aggregate
    combined map-side, so a busy office pair never gathers its rows in one task.
    """
    ret = tables["car_returns"].select("bid", F.col("eid").alias("return_eid"), "logged_at").distinct()
    hand = tables["handover"].select("bid", F.col("eid").alias("handover_eid")).distinct()
    emp = employee_zips(tables["employees"])
    flows = (
        ret.join(hand, "bid")
        .join(emp.select(F.col("eid").alias("return_eid"), F.col("zip").alias("to_zip")), "return_eid")
        .join(emp.select(F.col("eid").alias("handover_eid"), F.col("zip").alias("from_zip")), "handover_eid")
        .withColumn("month", F.trunc(utc_date("logged_at"), "month"))
    )
    return flows.groupBy("month", "from_zip", "to_zip").agg(F.count_distinct("bid").alias("n_returns"))
