"""Link tests against a parent table's distinct key values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_linked(df: DataFrame, cols: list[str], parent: DataFrame, parent_cols: list[str], flag: str) -> DataFrame:
    """Adds ``flag``: true when the row's ``cols`` equal some parent row's ``parent_cols`` exactly.

    The parent side is reduced to its distinct non-null keys first, so the
    join never multiplies rows.
    """
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).dropna().distinct()
    return df.join(keys.withColumn(flag, F.lit(True)), cols, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
