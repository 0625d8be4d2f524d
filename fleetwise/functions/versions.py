"""Current versions and repeat handling.

Lifecycle tables are delivered at least once and bookings are amended, so
jobs first collapse exact repeats and keep, per key, the row with the latest
``logged_at``. The latest version is picked with ``max_by`` inside a grouped
aggregate, which Spark combines map-side before the shuffle on the key, so a
key with many versions never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: list[str], order: str = "logged_at") -> DataFrame:
    """Per key, the row with the greatest ``order`` value (all columns kept)."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])


def current_bookings(bookings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each booking in its current version: per bid, the latest logged_at.

    With ``columns``, only those (plus bid and logged_at) are carried, so the
    scan reads only them: no two different rows share bid and logged_at, so
    the row picked does not depend on the other columns.
    """
    if columns is not None:
        bookings = bookings.select(*dict.fromkeys(["bid", *columns, "logged_at"]))
    return latest_version(bookings.where(F.col("bid").isNotNull()), ["bid"])


def current_bookings_where(
    bookings: DataFrame, keep: Callable[[DataFrame], DataFrame], columns: list[str] | None = None
) -> DataFrame:
    """Current bookings that the filter ``keep`` lets through.

    A booking can only pass in its current version if some version passes, so
    versions are compared for those bids alone: for a report window, most
    bookings of the table leave before the shuffle that picks versions.
    ``keep`` must only filter rows, by columns among ``columns``.
    """
    some = keep(bookings).select("bid")
    return keep(current_bookings(bookings.join(some, "bid", "left_semi"), columns))


def current_of(tables: dict[str, DataFrame], columns: list[str] | None = None) -> DataFrame:
    """Current bookings for the rules: the precomputed ``current_bookings`` entry when the
    caller supplies one (a stream reuses it for every micro-batch), else picked from bookings."""
    if "current_bookings" in tables:
        df = tables["current_bookings"]
        return df if columns is None else df.select(*dict.fromkeys(["bid", *columns, "logged_at"]))
    return current_bookings(tables["bookings"], columns)


def assigned_bids(assigns: DataFrame) -> DataFrame:
    """Distinct bids that have an assignment row."""
    return assigns.select("bid").where(F.col("bid").isNotNull()).distinct()


def car_pools(car_details: DataFrame) -> DataFrame:
    """Distinct cars with their pool (brand, model, zip)."""
    return car_details.select("plate", "brand", "model", "zip").distinct()


def car_zips(car_details: DataFrame) -> DataFrame:
    """Distinct (plate, zip) pairs; repeated plates are exact copies."""
    return car_details.select("plate", "zip").distinct()


def employee_zips(employees: DataFrame) -> DataFrame:
    """Distinct (eid, zip) pairs; repeated eids are exact copies."""
    return employees.select("eid", "zip").distinct()


def model_prices(car_models: DataFrame) -> DataFrame:
    """Distinct catalogue prices per (brand, model)."""
    return car_models.select("brand", "model", "deposit", "daily").distinct()
