"""Keys of rows: violation rows (table_name, rule, row_key), all strings, and ranges and sets of ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.schema import KEYS
from fleetwise.session import work_dir

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]
# So many blocks of ids, about 100 MB, are sent to every task at most.
MAX_SENT_BLOCKS = 2_000_000


def row_key(name: str) -> Column:
    """The row's key columns as text joined by '|', a null part as empty text."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in KEYS[name]]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def within_ranges(rows: DataFrame, column: str, ranges: int = 200) -> Column:
    """Whether ``column`` lies near an id of ``rows``: a test that every id of ``rows`` passes.

    Ids are cut into ranges that widen with the distance from the median of ``rows``, so there are
    few of them however far off a single id lies; those that hold an id of ``rows`` pass. Where ids
    grow with time, this keeps most of a table's history out of a join with a few days' rows
    before anything is shuffled.
    """
    ids = rows.select(column).dropna()
    found = ids.agg(F.percentile_approx(column, [0.05, 0.5, 0.95])).first()[0]
    if found is None:
        return F.lit(False)
    low, middle, high = map(float, found)
    away = (F.col(column).cast("double") - F.lit(middle)) / F.lit(high - low + 1)
    at = (F.signum(away) * F.floor(F.log2(F.abs(away) + 1) * ranges)).cast("int")
    return F.coalesce(at.isin([r[0] for r in ids.select(at).distinct().collect()]), F.lit(False))


def _block(column: str) -> tuple[Column, Column]:
    """The block of 64 ids that an id lies in, and its bit there."""
    return F.expr(f"shiftright({column}, 6)"), F.expr(f"shiftleft(1L, cast({column} & 63 AS int))")


def id_blocks(rows: DataFrame, column: str) -> DataFrame:
    """The ids in ``column`` as a compact set: a row for every block of 64 ids, with a bit for each id."""
    work_dir(rows.sparkSession)
    block, bit = _block(column)
    return rows.dropna(subset=[column]).groupBy(block.alias("_block")).agg(F.bit_or(bit).alias("_ids")).checkpoint()


def with_ids(df: DataFrame, column: str, blocks: DataFrame, max_sent: int = MAX_SENT_BLOCKS) -> DataFrame:
    """Rows of df whose ``column`` is among the ids of ``blocks``, see :func:`id_blocks`.

    The blocks are sent to where df is read, so df is not shuffled; only if there are more than
    ``max_sent`` may Spark shuffle both.
    """
    block, bit = _block(column)
    held = blocks if blocks.count() > max_sent else F.broadcast(blocks)
    return df.withColumn("_block", block).join(held, "_block").where(F.col("_ids").bitwiseAND(bit) != 0).select(*df.columns)
