"""Multiset comparison of two tables with the same columns.

Rows of the left side count 1 and rows of the right side -1, and one grouped
aggregate adds them up, so each side is moved once, a row held many times is
never expanded and order never matters: a, a, b differs from a, b, b.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_unordered(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """(side, *columns, copies): rows held more often on one side, by how many copies."""
    signed = left.select(*columns, F.lit(1).alias("_d")).union(right.select(*columns, F.lit(-1)))
    keyed = signed.groupBy(*columns).agg(F.sum("_d").alias("_d"))
    return keyed.where(F.col("_d") != 0).select(
        F.when(F.col("_d") > 0, F.lit("left_only")).otherwise(F.lit("right_only")).alias("side"),
        *columns,
        F.abs(F.col("_d")).cast("long").alias("copies"),
    )
