"""Parallel arrays unnested position by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unnest_parallel(df: DataFrame, keep: list[str], lead: tuple[str, Column], others: dict[str, Column]) -> DataFrame:
    """One row per position of the lead array, with the element at that position of each other array.

    ``lead`` is (output name, array column); ``others`` maps output names to
    array columns. The lead array sets the row count: a shorter other array
    reads as null past its end (``get`` never fails on a missing position) and
    a longer one is cut. A null or empty lead array gives no rows. Adds
    ``pos``, the 0-based position.
    """
    name, array = lead
    exploded = df.select(*keep, *[c.alias(f"_arr_{n}") for n, c in others.items()], F.posexplode(array).alias("pos", name))
    return exploded.select(*keep, "pos", name, *[F.get(F.col(f"_arr_{n}"), F.col("pos")).alias(n) for n in others])
