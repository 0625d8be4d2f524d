"""How car pools are used, and renters who come back or hold several accounts.

A pool is a model at an office. Bookings count in their current version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions.components import connected_components
from fleetwise.functions.periods import booking_end, utc_date
from fleetwise.functions.versions import car_pools, current_bookings

POOL = ["brand", "model", "zip"]


def pool_peak_demand(tables: dict[str, DataFrame]) -> DataFrame:
    """Per pool its cars, the most bookings that need a car on one day, and the first such day.

    Need changes only where a booking starts or has ended, so changes are summed
    by pool and day first; a busy pool then has at most one row for each day.
    """
    needs = current_bookings(tables["bookings"], [*POOL, "sdate", "days"]).where("sdate IS NOT NULL AND days >= 1")
    starts = needs.select(*POOL, F.col("sdate").alias("day"), F.lit(1).alias("change"))
    ends = needs.select(*POOL, F.date_add("sdate", F.col("days")).alias("day"), F.lit(-1).alias("change"))
    changes = starts.unionByName(ends).groupBy(*POOL, "day").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy(*POOL).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    level = changes.withColumn("need", F.sum("change").over(so_far))
    peaks = level.groupBy(*POOL).agg(
        F.max("need").alias("peak"), F.max(F.struct("need", F.datediff(F.lit("9999-12-31"), "day").alias("left"), "day")).alias("top")
    )
    cars = car_pools(tables["car_details"]).groupBy(*POOL).agg(F.countDistinct("plate").alias("cars"))
    cars, peaks = cars.alias("c"), peaks.alias("p")
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"p.{k}")) for k in POOL]
    peak, owned = F.coalesce("peak", F.lit(0)), F.coalesce("cars", F.lit(0))
    return cars.join(peaks, same, "full_outer").select(
        *[F.coalesce(f"c.{k}", f"p.{k}").alias(k) for k in POOL],
        owned.alias("cars"),
        peak.alias("peak"),
        F.col("top.day").alias("peak_day"),
        F.greatest(peak - owned, F.lit(0)).cast("long").alias("shortfall"),
    )


def idle_car_days_by_pool(tables: dict[str, DataFrame]) -> DataFrame:
    """Per pool and month the car-days on hand, rented and idle; doubly booked days count once."""
    cars = car_pools(tables["car_details"])
    periods = (
        current_bookings(tables["bookings"], ["sdate", "days"])
        .where("sdate IS NOT NULL AND days >= 1")
        .select("bid", "sdate", booking_end().alias("edate"))
    )
    rented = tables["assigns"].select("bid", "plate").distinct().join(periods, "bid").join(cars, "plate")
    days = rented.select(*POOL, "plate", F.explode(F.sequence("sdate", "edate")).alias("day")).distinct()
    by_month = days.groupBy(*POOL, F.trunc("day", "month").alias("month")).agg(F.count("*").alias("rented"))
    # one row with the first and the last rented month
    span = by_month.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    pools = cars.groupBy(*POOL).agg(F.countDistinct("plate").alias("cars"))
    grid = pools.join(F.broadcast(months)).withColumn("car_days", F.col("cars") * F.dayofmonth(F.last_day("month")))
    rented_days = F.coalesce("rented", F.lit(0))
    return grid.join(by_month, [*POOL, "month"], "left").select(
        *POOL, "month", "cars", "car_days", rented_days.alias("rented_days"), (F.col("car_days") - rented_days).alias("idle_days")
    )


def renter_repeat_rate(tables: dict[str, DataFrame], within: int = 90) -> DataFrame:
    """Per office its renters, and how many booked again within some days of a booking's last day.

    A booking's days of grace run from its last day. The bookings that its renter made by
    their start and by their end are counted in one running count over the renter's days,
    so a renter with very many bookings costs a sort, not pairs.
    """
    made = current_bookings(tables["bookings"], ["email", "zip", "sdate", "days", "bdate"]).where("email IS NOT NULL AND zip IS NOT NULL")
    made = made.withColumn("last", booking_end())
    # on the same day the start comes before bookings made, and the end after them
    days = [F.col("last"), F.col("bdate"), F.date_add("last", within)]
    events = F.array(*[F.struct(day.alias("day"), F.lit(kind).alias("kind")) for kind, day in enumerate(days)])
    by_day = Window.partitionBy("email").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    is_made = (F.col("kind") == 1) & F.col("day").isNotNull()
    counted = made.select("email", "zip", "bid", "bdate", "last", F.inline(events)).withColumn("made", F.count(F.when(is_made, 1)).over(by_day))
    by = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("made")))
    itself = F.max(F.coalesce(F.datediff("bdate", "last").between(0, within), F.lit(False)).cast("int"))
    again = counted.groupBy("zip", "email", "bid").agg((by(2) - by(0) > itself).alias("again"))
    return (
        again.groupBy("zip", "email").agg(F.max("again").alias("again"))
        .groupBy("zip")
        .agg(F.count("*").alias("renters"), F.count_if("again").alias("repeat_renters"))
        .withColumn("repeat_rate", F.col("repeat_renters") / F.col("renters"))
    )


def forecast_pickups(tables: dict[str, DataFrame], start: dt.date, days: int = 28, history: int = 364) -> DataFrame:
    """Rentals that will start at each office on each of the next days, as known when ``start`` begins (UTC).

    Returns zip, day, booked (made so far) and expected. Some bookings for a day are made
    only after ``start``: of the rentals begun in the days of ``history``, the share that
    was made no more days ahead than the day is away. That share of the office's mean
    starts a day is added to what is booked. Offices without bookings get 0.
    """
    known = tables["bookings"].where(F.col("bid").isNotNull() & (utc_date("logged_at") < F.lit(start)))
    current = known.groupBy("bid").agg(
        F.max_by(F.struct("zip", "sdate"), "logged_at").alias("now"), F.min("logged_at").alias("made_at")
    ).select("now.*", F.datediff("now.sdate", utc_date("made_at")).alias("ahead"))
    past = current.where(F.col("sdate").between(F.lit(start - dt.timedelta(history)), F.lit(start - dt.timedelta(1))))
    usual = past.groupBy("zip").agg((F.count("*") / F.lit(history)).alias("usual"))
    shares = F.array(*[F.count_if(F.col("ahead") <= away) / F.nullif(F.count("*"), F.lit(0)) for away in range(days)])
    still_to_come = past.agg(shares.alias("shares")).select(F.posexplode("shares").alias("away", "share"))
    booked = current.groupBy("zip", F.col("sdate").alias("day")).agg(F.count("*").alias("booked"))

    coming = F.sequence(F.lit(0), F.lit(days - 1))
    grid = tables["locations"].select("zip").where("zip IS NOT NULL").distinct().select("zip", F.explode(coming).alias("away"))
    grid = grid.join(still_to_come, "away").withColumn("day", F.date_add(F.lit(start), F.col("away")))
    out = grid.join(usual, "zip", "left").join(booked, ["zip", "day"], "left")
    made = F.coalesce("booked", F.lit(0))
    return out.select("zip", "day", made.alias("booked"), (made + F.coalesce(F.col("usual") * F.col("share"), F.lit(0.0))).alias("expected"))


def renter_account_groups(tables: dict[str, DataFrame]) -> DataFrame:
    """Emails that share payment cards, directly or through others, with the first email of their group."""
    cards = (
        tables["bookings"].select("email", F.replace("ccnum", F.lit(" "), F.lit("")).alias("card"))
        .where("email IS NOT NULL AND card <> ''")
        .distinct()
    )
    first = cards.groupBy("card").agg(F.min("email").alias("first"))
    groups = connected_components(cards.join(first, "card").select("first", "email"), "first", "email")
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    known = tables["renters"].select(F.col("email").alias("node")).distinct().withColumn("registered", F.lit(True))
    return groups.join(sizes, "component").join(known, "node", "left").select(
        F.col("node").alias("email"),
        F.col("component").alias("group_id"),
        "group_size",
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )
