"""Revenue for a report window.

Revenue = rental income + driver-hire income - fixed fleet cost. Anything that
overlaps the window counts in full; nothing is prorated and nothing is
validated, so reports reflect the tables as stored. Exact repeats count once
and a booking counts in its current version.

The plans are one lazy DataFrame each: bookings without any version in the
window leave first, the current versions of the rest are filtered to the window, semi-joined to the assignments (no duplicates can arise),
then priced against the broadcast model catalogue. Only per-office or
per-model totals reach any single-partition step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions.periods import as_date, booking_end, hire_days, overlapping, utc_date
from fleetwise.functions.versions import (
    assigned_bids,
    car_zips,
    current_bookings,
    current_bookings_where,
    employee_zips,
    model_prices,
)
from fleetwise.schema import TOTAL

HIRE_RATE = 10
PER_CAR = 100
# The booking columns revenue reads; the scan reads only these.
BOOKING_COLUMNS = ["sdate", "days", "brand", "model", "zip"]


def _total(c: Column) -> Column:
    return F.coalesce(F.sum(c.cast(TOTAL)), F.lit(0).cast(TOTAL)).cast(TOTAL)


def window_bookings(tables: dict[str, DataFrame], lo, hi) -> DataFrame:
    """Current bookings overlapping lo .. hi."""
    return current_bookings_where(tables["bookings"], lambda b: overlapping(b, lo, hi), BOOKING_COLUMNS)


def priced_bookings(bookings: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Assigned bookings with a known model, with rent = daily x days."""
    assigned = bookings.join(assigned_bids(tables["assigns"]), "bid", "left_semi")
    priced = assigned.join(model_prices(tables["car_models"]), ["brand", "model"])
    return priced.withColumn("rent", F.col("daily") * F.col("days"))


def rent_items(tables: dict[str, DataFrame], lo, hi) -> DataFrame:
    """One row per assigned, priced booking overlapping the window."""
    return priced_bookings(window_bookings(tables, lo, hi), tables)


def hire_items(tables: dict[str, DataFrame], lo, hi, rate: int = HIRE_RATE) -> DataFrame:
    """Distinct hires overlapping the window, each with its income."""
    hires = tables["hires"].distinct()
    hit = hires.where((F.col("fromdate") <= as_date(hi)) & (F.col("todate") >= as_date(lo)))
    return hit.withColumn("income", hire_days() * F.lit(rate))


def used_plates(tables: dict[str, DataFrame], lo, hi) -> DataFrame:
    """Distinct plates of assignments whose current booking overlaps the window.

    Rent and car cost both start from the same current-version aggregation of
    bookings; the two identical exchanges are reused by adaptive execution.
    """
    win = window_bookings(tables, lo, hi).select("bid")
    return tables["assigns"].select("bid", "plate").join(win, "bid", "left_semi").select("plate").distinct()


def rental_income(tables: dict[str, DataFrame], lo, hi) -> DataFrame:
    return rent_items(tables, lo, hi).agg(_total(F.col("rent")).alias("rental_income"))


def driver_income(tables: dict[str, DataFrame], lo, hi, rate: int = HIRE_RATE) -> DataFrame:
    return hire_items(tables, lo, hi, rate).agg(_total(F.col("income")).alias("driver_income"))


def fleet_cost(tables: dict[str, DataFrame], lo, hi, per_car: int = PER_CAR) -> DataFrame:
    plates = used_plates(tables, lo, hi)
    return plates.agg((F.count("*") * F.lit(per_car)).cast(TOTAL).alias("fleet_cost"))


def compute_revenue(tables: dict[str, DataFrame], lo, hi, rate: int = HIRE_RATE, per_car: int = PER_CAR) -> DataFrame:
    """Company revenue for the window as a one-row DataFrame; may be negative.

    A null window bound qualifies nothing, so it gives 0.
    """
    rent = rent_items(tables, lo, hi).select(F.col("rent").cast(TOTAL).alias("amount"))
    hire = hire_items(tables, lo, hi, rate).select(F.col("income").cast(TOTAL).alias("amount"))
    cost = used_plates(tables, lo, hi).select(F.lit(-per_car).cast(TOTAL).alias("amount"))
    return rent.unionByName(hire).unionByName(cost).agg(_total(F.col("amount")).alias("revenue"))


def location_amounts(tables: dict[str, DataFrame], lo, hi, rate: int = HIRE_RATE, per_car: int = PER_CAR) -> DataFrame:
    """Signed revenue items keyed by the office they are credited to.

    Rent goes to the booking's office, hire income to the driver's office and
    car cost to the office where the car is parked.
    """
    rent = rent_items(tables, lo, hi).select("zip", F.col("rent").cast(TOTAL).alias("amount"))
    hire = (
        hire_items(tables, lo, hi, rate)
        .join(employee_zips(tables["employees"]), "eid")
        .select("zip", F.col("income").cast(TOTAL).alias("amount"))
    )
    cost = (
        used_plates(tables, lo, hi)
        .join(car_zips(tables["car_details"]), "plate")
        .select("zip", F.lit(-per_car).cast(TOTAL).alias("amount"))
    )
    return rent.unionByName(hire).unionByName(cost)


def offices(tables: dict[str, DataFrame]) -> DataFrame:
    return tables["locations"].select("zip", "lname").where(F.col("zip").isNotNull()).distinct()


def revenue_by_location(tables: dict[str, DataFrame], lo, hi, rate: int = HIRE_RATE, per_car: int = PER_CAR) -> DataFrame:
    """Revenue per listed office; idle offices get 0, unlisted zips are dropped."""
    per_zip = location_amounts(tables, lo, hi, rate, per_car).groupBy("zip").agg(_total(F.col("amount")).alias("revenue"))
    joined = offices(tables).join(per_zip, "zip", "left")
    return joined.select("zip", "lname", F.coalesce("revenue", F.lit(0).cast(TOTAL)).cast(TOTAL).alias("revenue"))


def revenue_ties(revenue: DataFrame) -> DataFrame:
    """How many offices share each revenue value."""
    return revenue.groupBy("revenue").agg(F.count("*").alias("n_locations"))


def revenue_by_model(tables: dict[str, DataFrame], lo, hi) -> DataFrame:
    """Rental income and booking count per model for the window."""
    items = rent_items(tables, lo, hi)
    return items.groupBy("brand", "model").agg(
        F.count("*").alias("n_bookings"), _total(F.col("rent")).alias("rental_income")
    )


def model_income_by_location(tables: dict[str, DataFrame], lo, hi) -> DataFrame:
    """Rental income per booking office and model for the window."""
    items = rent_items(tables, lo, hi)
    return items.groupBy("zip", "brand", "model").agg(_total(F.col("rent")).alias("rental_income"))


def revenue_rollup(tables: dict[str, DataFrame], year: int = 2025) -> DataFrame:
    """Rental income by office and start month, with office subtotals and a grand total."""
    lo, hi = dt.date(year, 1, 1), dt.date(year, 12, 31)
    started = F.col("sdate").between(F.lit(lo), F.lit(hi))
    cb = current_bookings_where(tables["bookings"], lambda b: b.where(started), BOOKING_COLUMNS)
    items = priced_bookings(cb, tables).withColumn("month", F.trunc("sdate", "month"))
    return items.rollup("zip", "month").agg(
        F.count("*").alias("n_bookings"), _total(F.col("rent")).alias("rental_income")
    ).select("zip", "month", "n_bookings", "rental_income")


def _months_overlapped(start: Column, end: Column, year: int) -> Column:
    """Months of the year whose window lo .. hi satisfies start <= hi and end >= lo."""
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 1)
    lo_m = F.greatest(F.trunc(F.least(start, end), "month"), F.lit(first))
    hi_m = F.least(F.trunc(F.greatest(start, end), "month"), F.lit(last))
    months = F.when(lo_m <= hi_m, F.sequence(lo_m, hi_m, F.expr("INTERVAL 1 MONTH")))
    return F.filter(months, lambda m: (start <= F.last_day(m)) & (end >= m))


def monthly_revenue_by_location(
    tables: dict[str, DataFrame], year: int = 2025, rate: int = HIRE_RATE, per_car: int = PER_CAR
) -> DataFrame:
    """Office revenue for each month of the year, each month its own window.

    Each item is exploded to the months it overlaps (at most twelve), so the
    twelve windows come from one scan of each table and one aggregation.
    """
    cb = current_bookings(tables["bookings"], BOOKING_COLUMNS)
    cb = cb.withColumn("_months", _months_overlapped(F.col("sdate"), booking_end(), year))
    cb = cb.where(F.size("_months") > 0).select("*", F.explode("_months").alias("month")).drop("_months")
    rent = priced_bookings(cb, tables).select("month", "zip", F.col("rent").cast(TOTAL).alias("amount"))

    hires = tables["hires"].distinct()
    hires = hires.withColumn("_months", _months_overlapped(F.col("fromdate"), F.col("todate"), year))
    hires = hires.where(F.size("_months") > 0).select("*", F.explode("_months").alias("month"))
    hire = hires.join(employee_zips(tables["employees"]), "eid").select(
        "month", "zip", (hire_days() * F.lit(rate)).cast(TOTAL).alias("amount")
    )

    plates = (
        tables["assigns"].select("bid", "plate").join(cb.select("bid", "month"), "bid").select("month", "plate").distinct()
    )
    cost = plates.join(car_zips(tables["car_details"]), "plate").select(
        "month", "zip", F.lit(-per_car).cast(TOTAL).alias("amount")
    )
    per = rent.unionByName(hire).unionByName(cost).groupBy("month", "zip").agg(_total(F.col("amount")).alias("revenue"))
    all_months = F.sequence(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 1)), F.expr("INTERVAL 1 MONTH"))
    grid = offices(tables).select("zip", "lname", F.explode(all_months).alias("month"))
    out = grid.join(per, ["month", "zip"], "left")
    return out.select("month", "zip", "lname", F.coalesce("revenue", F.lit(0).cast(TOTAL)).cast(TOTAL).alias("revenue"))


def _by_month(df: DataFrame, start: Column, end: Column, year: int) -> DataFrame:
    """Rows repeated for each month of the year that their period overlaps."""
    months = df.withColumn("_months", _months_overlapped(start, end, year)).where(F.size("_months") > 0)
    return months.select("*", F.explode("_months").alias("month")).drop("_months")


def revenue_restatements(
    tables: dict[str, DataFrame], year: int = 2025, rate: int = HIRE_RATE, per_car: int = PER_CAR
) -> DataFrame:
    """Office revenue of each month as known when the month closed, and as known now.

    Only rows logged before the next month began (UTC) count as first reported, with each
    booking in its latest version by then. All other tables count as they are stored.
    Every version carries the time that replaced it, so both figures of all months come
    from one pass: a version is the one first reported where the close lies between its
    own time and that one.
    """
    closed = lambda at: F.coalesce(utc_date(at) <= F.last_day("month"), F.lit(False))
    versions = tables["bookings"].where("bid IS NOT NULL").select("bid", *BOOKING_COLUMNS, "logged_at").distinct()
    replaced = F.lead("logged_at").over(Window.partitionBy("bid").orderBy("logged_at"))
    versions = _by_month(versions.withColumn("replaced_at", replaced), F.col("sdate"), booking_end(), year)
    versions = versions.withColumns({
        "then": closed("logged_at") & ~closed("replaced_at"), "now": F.col("replaced_at").isNull(),
    }).where("then OR now")

    def amounts(df: DataFrame, then: Column, now: Column, amount: Column) -> DataFrame:
        value = amount.cast(TOTAL)
        return df.select("month", "zip", F.when(then, value).alias("then"), F.when(now, value).alias("now"))

    assigned = tables["assigns"].groupBy("bid").agg(F.min("logged_at").alias("assigned_at"))
    rented = versions.join(assigned, "bid").join(model_prices(tables["car_models"]), ["brand", "model"])
    rent = amounts(rented, F.col("then") & closed("assigned_at"), F.col("now"), F.col("daily") * F.col("days"))

    hires = _by_month(tables["hires"].distinct(), F.col("fromdate"), F.col("todate"), year)
    hires = hires.join(employee_zips(tables["employees"]), "eid")
    hire = amounts(hires, closed("logged_at"), F.lit(True), hire_days() * F.lit(rate))

    plates = tables["assigns"].groupBy("bid", "plate").agg(F.min("logged_at").alias("assigned_at"))
    used = versions.select("bid", "month", "then", "now").join(plates, "bid").groupBy("month", "plate").agg(
        F.max(F.col("then") & closed("assigned_at")).alias("then"), F.max("now").alias("now")
    )
    cost = amounts(used.join(car_zips(tables["car_details"]), "plate"), F.col("then"), F.col("now"), F.lit(-per_car))

    per = rent.unionByName(hire).unionByName(cost).groupBy("month", "zip").agg(
        _total(F.col("then")).alias("then"), _total(F.col("now")).alias("now")
    )
    all_months = F.sequence(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 1)), F.expr("INTERVAL 1 MONTH"))
    grid = offices(tables).select("zip").distinct().select("zip", F.explode(all_months).alias("month"))
    first, last = (F.coalesce(c, F.lit(0)).cast(TOTAL) for c in ["then", "now"])
    return grid.join(per, ["month", "zip"], "left").select(
        "month", "zip", first.alias("first_reported"), last.alias("restated"), (last - first).cast(TOTAL).alias("change")
    )
