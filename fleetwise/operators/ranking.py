"""Tie-aware rankings of offices and models.

Ranks follow the last-place tie rule: a row's rank is the number of rows in
its group whose value is at least its own, so values 9, 9, 5 rank 2, 2, 3.
That is neither ``rank()`` nor ``dense_rank()``; it is a running count over a
RANGE frame, which keeps whole tie groups together. Cutting at rank <= n thus
drops a tie group that straddles n instead of splitting it.

Per-group ranks are windows over per-office model totals. Ranks and positions
over all offices are distributed sorts, since the number of offices grows with
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions.sequence import arrival_sequence, running_count_desc
from fleetwise.session import work_dir


def max_rank(df: DataFrame, value: str, partition: list[str] | None = None, name: str = "rank") -> DataFrame:
    """Adds the last-place tie rank of ``value`` (descending) within ``partition``.

    Within groups it is a running count over a RANGE frame. Over the whole
    DataFrame it comes from per-value counts with a distributed running sum,
    joined back on the value (null-safe), so no task holds all rows.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(F.desc(value)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(name, F.count(F.lit(1)).over(w).cast("int"))
    ranks = running_count_desc(df, value, "_rank").withColumnRenamed(value, "_value")
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_value"]))
    return joined.select(*df.columns, F.col("_rank").cast("int").alias(name))


def _materialized(df: DataFrame) -> DataFrame:
    """The totals written once to the work folder, so the ranking reads them, not their plan."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def location_leaderboard(revenue: DataFrame) -> DataFrame:
    """Every office with its tie rank and its position in leaderboard order.

    Order: revenue descending, then lname ascending in binary order, then zip.
    """
    ranked = max_rank(_materialized(revenue), "revenue")
    order = [F.col("revenue").desc_nulls_last(), F.col("lname").asc_nulls_first(), F.col("zip").asc_nulls_first()]
    numbered = arrival_sequence(ranked, order, "position")
    return numbered.select("zip", "lname", "revenue", "rank", F.col("position").cast("int").alias("position"))


def top_n_location(revenue: DataFrame, n: int | None) -> DataFrame:
    """Offices with tie rank <= n, ordered by revenue then name; a null n keeps all."""
    ranked = max_rank(_materialized(revenue), "revenue")
    if n is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(n))
    return ranked.orderBy(F.desc("revenue"), F.asc("lname")).select("lname", "revenue", "rank")


def top_per_group(df: DataFrame, value: str, partition: list[str], n: int) -> DataFrame:
    """Rows whose tie rank within their group is <= n; a straddling tie is dropped whole."""
    return max_rank(df, value, partition).where(F.col("rank") <= F.lit(n))


def compare_ordered(left: DataFrame, right: DataFrame, position: str, columns: list[str]) -> DataFrame:
    """Position-by-position comparison of two ordered lists.

    Both sides carry an explicit position column; a full outer join on it
    pairs rows, and ``same`` is true when every compared column is equal
    (nulls equal to nulls).
    """
    l_sel = left.select(position, *[F.col(c).alias(f"left_{c}") for c in columns])
    r_sel = right.select(position, *[F.col(c).alias(f"right_{c}") for c in columns])
    joined = l_sel.join(r_sel, position, "full_outer")
    same = None
    for c in columns:
        eq = F.col(f"left_{c}").eqNullSafe(F.col(f"right_{c}"))
        same = eq if same is None else same & eq
    both = F.col(f"left_{columns[0]}").isNotNull() & F.col(f"right_{columns[0]}").isNotNull()
    return joined.withColumn("same", F.coalesce(same & both, F.lit(False)))
