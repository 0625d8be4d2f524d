"""Range joins between periods that share a key (a car or a driver).

A plain equi-join on the key followed by an overlap filter compares every
pair of a key's rows, and puts a busy car or driver in one task. Instead each
period is exploded into the fixed-width day buckets it touches and the join
runs on (key, bucket): a hot key is spread over its calendar, and each task
only compares periods that are near each other in time. A pair is emitted
only in the bucket that holds the later of the two start days, which both
periods cover, so no pair appears twice and no distinct is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = dt.date(1970, 1, 1)
BUCKET_DAYS = 7


def _bucket(day: Column, width: int) -> Column:
    return F.floor(F.datediff(day, F.lit(EPOCH)) / F.lit(width)).cast("long")


def bucketed(df: DataFrame, start: str, end: str, width: int = BUCKET_DAYS) -> DataFrame:
    """Rows with known start and end, one per day bucket their span touches.

    The span is taken from the earlier to the later of the two days, so even a
    reversed period is found by every period that could match it.
    """
    lo = F.least(F.col(start), F.col(end))
    hi = F.greatest(F.col(start), F.col(end))
    known = df.where(F.col(start).isNotNull() & F.col(end).isNotNull())
    return known.withColumn("_lo", lo).withColumn(
        "_bucket", F.explode(F.sequence(_bucket(lo, width), _bucket(hi, width)))
    )


def overlap_pairs(
    df: DataFrame,
    key: str,
    ident: str,
    start: str,
    end: str,
    rule: str = "share_day",
    other: DataFrame | None = None,
    width: int = BUCKET_DAYS,
) -> DataFrame:
    """Pairs of rows with the same key whose periods overlap.

    rule 'share_day': both periods non-empty and they have a common day.
    rule 'touch': s1 <= e2 and s2 <= e1, taken literally.

    Without ``other`` the result holds each unordered pair once, with
    l.ident < r.ident. With ``other`` it pairs every row of df (left) with
    every overlapping row of other (right), whatever their idents.
    Output columns are the input columns prefixed with 'l_' and 'r_'.
    """
    left = bucketed(df, start, end, width)
    right = left if other is None else bucketed(other, start, end, width)
    lcols = [c for c in df.columns]
    rcols = [c for c in (df if other is None else other).columns]
    a = left.select(*[F.col(c).alias(f"l_{c}") for c in lcols], F.col("_lo").alias("l__lo"), F.col("_bucket"))
    b = right.select(*[F.col(c).alias(f"r_{c}") for c in rcols], F.col("_lo").alias("r__lo"), F.col("_bucket").alias("_rb"))
    ls, le, rs, re_ = F.col(f"l_{start}"), F.col(f"l_{end}"), F.col(f"r_{start}"), F.col(f"r_{end}")
    cond = (F.col(f"l_{key}") == F.col(f"r_{key}")) & (F.col("_bucket") == F.col("_rb"))
    hit = (ls <= re_) & (rs <= le)
    if rule == "share_day":
        hit = hit & (ls <= le) & (rs <= re_)
    first = F.col("_bucket") == _bucket(F.greatest(F.col("l__lo"), F.col("r__lo")), width)
    joined = a.join(b, cond, "inner").where(hit & first)
    if other is None:
        joined = joined.where(F.col(f"l_{ident}") < F.col(f"r_{ident}"))
    return joined.select(*[f"l_{c}" for c in lcols], *[f"r_{c}" for c in rcols])


def day_coverage(df: DataFrame, start: str, end: str, keys: list[str], day: str = "day") -> DataFrame:
    """Distinct (keys, day) for every day covered by a row's start .. end."""
    known = df.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
    return known.select(*keys, F.explode(F.sequence(F.col(start), F.col(end))).alias(day)).distinct()


def day_blocks(start: str, end: str, top: int) -> Column:
    """The blocks of 1, 4, 16, .. 4**top days that tell which periods overlap: array of (level, at, whole).

    A period holds the largest blocks that lie inside it whole, and in part every block that
    reaches over one of its ends. Two periods share a day exactly if they share a block that
    one of them holds whole. A period of any length has a few blocks for each level.
    """
    first, last = (F.datediff(c, F.lit(EPOCH)) for c in (start, end))
    none = F.array().cast("array<bigint>")

    def inside(level: int) -> tuple[Column, Column]:
        width = 4**level
        return F.ceil(first / width), F.floor((last + 1) / width)

    def numbers(lo: Column, hi: Column) -> Column:
        return F.when(lo < hi, F.sequence(lo, hi - 1)).otherwise(none)

    def blocks(places: Column, level: int, whole: bool) -> Column:
        return F.transform(places, lambda at: F.struct(F.lit(level).alias("level"), at.alias("at"), F.lit(whole).alias("whole")))

    def at_level(level: int) -> list[Column]:
        (lo, hi), (above_lo, above_hi) = inside(level), inside(level + 1)
        covered = above_lo < above_hi if level < top else F.lit(False)
        whole = F.when(covered, F.concat(numbers(lo, above_lo * 4), numbers(above_hi * 4, hi))).otherwise(numbers(lo, hi))
        ends = F.array_distinct(F.array(F.floor(first / 4**level), F.floor(last / 4**level)))
        part = F.filter(ends, lambda at: (at < lo) | (at >= hi))
        return [blocks(whole, level, True), blocks(part, level, False)]

    return F.flatten(F.array(*[b for level in range(top + 1) for b in at_level(level)]))


def top_level(df: DataFrame, start: str, end: str) -> int:
    """The level of blocks that the longest period of df needs."""
    longest, top = df.agg(F.max(F.datediff(end, start))).first()[0] or 0, 0
    while 4 ** (top + 1) <= longest + 1:
        top += 1
    return top
