"""The six business rules, as audits of stored lifecycle rows.

- driver_double_booking: two hires of one driver that overlap, boundary days included.
- car_double_booking: two assignments of one car whose booking periods share a day.
- handover_location: keys handed over by staff of another office than the booking's.
- assigned_model: the assigned car is not of the booked brand and model.
- assigned_location: the assigned car is parked at another office than the booking's.
- hire_within_booking: a hire starting before its booking or ending after the
  day that follows the booking's last day.

Rows with unknown references pass every rule except assigned_model, which
needs a known car of the right model; unknown references are reported by the
foreign-key audit instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions.components import connected_components
from fleetwise.functions.periods import booking_end
from fleetwise.functions.versions import car_zips, current_bookings, employee_zips
from fleetwise.operators.intervals import overlap_pairs

# A hire may end this many days after the booking's last day.
END_SLACK_DAYS = 1


def booking_periods(tables: dict[str, DataFrame]) -> DataFrame:
    """Current bookings with a known start, with their last day as edate."""
    cb = current_bookings(tables["bookings"]).where(F.col("sdate").isNotNull())
    return cb.withColumn("edate", booking_end())


def assignment_periods(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct assignments joined to their current booking's period."""
    a = tables["assigns"].select("bid", "plate").distinct()
    return a.join(booking_periods(tables).select("bid", "sdate", "edate"), "bid")


def conflicting_bids(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Links (bid, other_bid) that join all bids whose periods overlap on one key, without listing pairs.

    In order of their start, a period that begins after all earlier ones of the key
    have ended starts a new run; every other one overlaps a period of its run. Each
    bid is linked with the smallest of its run. A period that ends before it starts
    only overlaps periods that hold both its days; these pairs are added.
    """
    known = df.where(F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()).select("bid", key, start, end).distinct()
    forward = known.where(F.col(start) <= F.col(end))
    order = Window.partitionBy(key).orderBy(start, end, "bid")
    latest = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = forward.withColumn("_new", F.coalesce(F.col(start) > latest, F.lit(False)).cast("long"))
    runs = runs.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    linked = runs.withColumn("_first", F.min("bid").over(Window.partitionBy(key, "_run"))).select(F.col("_first").alias("bid"), F.col("bid").alias("other_bid"))
    reversed_ = overlap_pairs(known.where(F.col(start) > F.col(end)), key, "bid", start, end, rule="touch", other=forward)
    return linked.unionByName(reversed_.select(F.col("l_bid").alias("bid"), F.col("r_bid").alias("other_bid"))).where("bid <> other_bid").distinct()


def driver_double_booking(tables: dict[str, DataFrame]) -> DataFrame:
    """Pairs of hires of one driver whose days overlap: (eid, bid, other_bid)."""
    hires = tables["hires"].select("bid", "eid", "fromdate", "todate").distinct()
    pairs = overlap_pairs(hires, "eid", "bid", "fromdate", "todate", rule="touch")
    return pairs.select(F.col("l_eid").alias("eid"), F.col("l_bid").alias("bid"), F.col("r_bid").alias("other_bid")).distinct()


def car_double_booking(tables: dict[str, DataFrame]) -> DataFrame:
    """Pairs of assignments of one car whose booking periods share a day: (plate, bid, other_bid)."""
    periods = assignment_periods(tables)
    pairs = overlap_pairs(periods, "plate", "bid", "sdate", "edate", rule="share_day")
    return pairs.select(F.col("l_plate").alias("plate"), F.col("l_bid").alias("bid"), F.col("r_bid").alias("other_bid")).distinct()


def handover_location(tables: dict[str, DataFrame]) -> DataFrame:
    """Handovers by staff based at another office than the booking's."""
    h = tables["handover"].select("bid", "eid").distinct()
    cb = current_bookings(tables["bookings"], ["bid", "zip"]).select("bid", F.col("zip").alias("booking_zip"))
    emp = employee_zips(tables["employees"]).withColumnRenamed("zip", "employee_zip")
    out = h.join(cb, "bid").join(emp, "eid")
    return out.where(F.col("booking_zip") != F.col("employee_zip")).select("bid", "eid", "booking_zip", "employee_zip")


def assigned_model(tables: dict[str, DataFrame]) -> DataFrame:
    """Assignments whose car is not of the booked model; unknown bookings or cars fail."""
    a = tables["assigns"].select("bid", "plate").distinct()
    cb = current_bookings(tables["bookings"], ["bid", "brand", "model"]).select("bid", "brand", "model")
    cars = tables["car_details"].select("plate", "brand", "model").distinct()
    return a.join(cb, "bid", "left").join(cars, ["plate", "brand", "model"], "left_anti").select("bid", "plate")


def assigned_location(tables: dict[str, DataFrame]) -> DataFrame:
    """Assignments whose car is parked at another office than the booking's."""
    a = tables["assigns"].select("bid", "plate").distinct()
    cb = current_bookings(tables["bookings"], ["bid", "zip"]).select("bid", F.col("zip").alias("booking_zip"))
    cars = car_zips(tables["car_details"]).withColumnRenamed("zip", "car_zip")
    out = a.join(cb, "bid").join(cars, "plate")
    return out.where(F.col("booking_zip") != F.col("car_zip")).select("bid", "plate", "booking_zip", "car_zip")


def hire_within_booking(tables: dict[str, DataFrame], slack: int = END_SLACK_DAYS) -> DataFrame:
    """Hires starting before the booking or ending after sdate + days - 1 + slack."""
    h = tables["hires"].select("bid", "eid", "fromdate", "todate").distinct()
    cb = current_bookings(tables["bookings"], ["bid", "sdate", "days"]).select("bid", "sdate", "days")
    out = h.join(cb, "bid")
    late = F.col("todate") > F.date_add("sdate", F.col("days") - 1 + F.lit(slack))
    return out.where((F.col("fromdate") < F.col("sdate")) | late).select("bid", "eid", "fromdate", "todate", "sdate", "days")


def audit_business_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored lifecycle row breaking a business rule, as violations."""
    def rows(df: DataFrame, table: str, rule: str, col: str = "bid") -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(col).cast("string").alias("row_key"))

    d = conflicting_bids(tables["hires"], "eid", "fromdate", "todate")
    c = conflicting_bids(assignment_periods(tables).where("sdate <= edate"), "plate", "sdate", "edate")
    parts = [
        rows(d, "hires", "driver_double_booking"),
        rows(d, "hires", "driver_double_booking", "other_bid"),
        rows(c, "assigns", "car_double_booking"),
        rows(c, "assigns", "car_double_booking", "other_bid"),
        rows(handover_location(tables), "handover", "handover_location"),
        rows(assigned_model(tables), "assigns", "assigned_model"),
        rows(assigned_location(tables), "assigns", "assigned_location"),
        rows(hire_within_booking(tables), "hires", "hire_within_booking"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def _groups(edges: DataFrame, members: DataFrame, key: str) -> DataFrame:
    comp = connected_components(edges, "bid", "other_bid")
    sized = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    out = members.join(comp.withColumnRenamed("node", "bid"), "bid").join(sized, "component")
    return out.select("bid", key, F.col("component").alias("group_id"), "group_size")


def hire_conflict_groups(tables: dict[str, DataFrame]) -> DataFrame:
    """Hires clustered by driver double-bookings: (bid, eid, group_id, group_size)."""
    pairs = conflicting_bids(tables["hires"], "eid", "fromdate", "todate")
    members = tables["hires"].select("bid", "eid").distinct()
    return _groups(pairs, members, "eid")


def car_conflict_groups(tables: dict[str, DataFrame]) -> DataFrame:
    """Assignments clustered by car double-bookings: (bid, plate, group_id, group_size)."""
    pairs = conflicting_bids(assignment_periods(tables).where("sdate <= edate"), "plate", "sdate", "edate")
    members = tables["assigns"].select("bid", "plate").distinct()
    return _groups(pairs, members, "plate")
