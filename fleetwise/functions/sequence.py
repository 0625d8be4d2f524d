"""Arrival sequence numbers 1..n in a total order, without a one-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
the rows are range-sorted across partitions instead; each partition numbers
its own rows, and a table of per-partition counts (one row per partition, so
its size is bounded by the partition count, not the data) gives each
partition its offset. The numbered rows are checkpointed before the offsets
are taken, so a recomputed task cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.session import work_dir


def arrival_sequence(df: DataFrame, order: list[str | Column], name: str = "seq") -> DataFrame:
    """df with a bigint column ``name`` numbering rows 1.. in ``order``.

    Column names sort ascending with nulls first; Column expressions sort as
    given. Rows that tie on every order column get adjacent numbers in no
    particular order; callers order by columns that only exact copies share.
    """
    work_dir(df.sparkSession)
    numbered = (
        df.orderBy(*[F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order])
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint()
    )
    parts = numbered.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = numbered.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")
    )
    return out.drop("_pid", "_mid", "_first", "_offset")


def running_count_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """Per distinct ``value``: the number of rows of df whose value is at least it.

    Nulls sort last, so a null's count is every row. The distinct values are
    range-sorted across partitions; each partition sums its own counts in
    order, and a table of per-partition totals (one row per partition) gives
    the offsets, so no step puts all values in one task.
    """
    work_dir(df.sparkSession)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = (
        counts.orderBy(F.col(value).desc_nulls_last())
        .select(value, "_n", F.spark_partition_id().alias("_pid"))
        .checkpoint()
    )
    within = Window.partitionBy("_pid").orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.select(value, "_pid", F.sum("_n").over(within).alias("_cum"))
    totals = ordered.groupBy("_pid").agg(F.sum("_n").alias("_t"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), "_pid").select(value, (F.col("_off") + F.col("_cum")).cast("long").alias(name))
