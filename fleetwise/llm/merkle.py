"""A hash tree over the rows of a dataset, with a proof for every row.

Rows fall into trees, such as one for each language, in which they are ranked. A node
is labelled with the interval of ranks that it covers: it contains another if their
intervals do, and a parent's interval less a node's own leaves its siblings. The tops
of all trees are the leaves of one more tree, whose top is the root of the dataset.

Twelve levels at a time are built and joined, from nodes whose ranks share a bucket,
so a task holds a few thousand nodes however large a tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwise.functions.sequence import arrival_sequence
from fleetwise.llm.store import stored

LEVELS, FANOUT = 12, 2
SPAN = FANOUT**LEVELS
NODE = "tree string, size long, bucket long, level int, lo long, hi long, digest string, top boolean"
WHOLE = "top AND lo = 0 AND hi = size"
STEPS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))

ARROW_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


class Node(NamedTuple):
    lo: int
    hi: int
    digest: str


def joined_digest(nodes: list[Node]) -> str:
    return hashlib.sha256("".join(n.digest for n in nodes).encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row's values, each behind its length in bytes; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels(nodes: list[Node], height: int | None) -> list[list[Node]]:
    """All levels over neighbouring nodes: `height` of them, or as many as leave one node."""
    found = [nodes]
    while len(found[-1]) > 1 if height is None else len(found) <= height:
        runs = [found[-1][i : i + FANOUT] for i in range(0, len(found[-1]), FANOUT)]
        found.append([Node(run[0].lo, run[-1].hi, joined_digest(run)) for run in runs])
    return found


def _bucket(width: int) -> Column:
    return F.floor(F.col("lo") / (width * SPAN)).cast("long")


def _builder(width: int) -> Callable[[pa.Table], pa.Table]:
    """Builds the levels over one bucket of nodes that cover `width` ranks each."""

    def build(table: pa.Table) -> pa.Table:
        rows = table.sort_by("lo").to_pydict()
        tree, size, bucket = rows["tree"][0], rows["size"][0], rows["bucket"][0]
        height = None if size <= width * SPAN else LEVELS  # a tree that fits is built up to its top
        made = levels([Node(*n) for n in zip(rows["lo"], rows["hi"], rows["digest"])], height)
        nodes = [(tree, size, bucket, at, *n, at == len(made) - 1) for at, level in enumerate(made) for n in level]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*nodes), kinds)], [f.split()[0] for f in NODE.split(", ")])

    return build


def build_tiers(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, twelve levels to a table; `leaves` has tree, size (of the tree), lo, hi and digest."""
    tiers, width = [], 1
    while True:
        members = leaves.select("tree", "size", _bucket(width).alias("bucket"), "lo", "hi", "digest")
        tiers.append(stored(members.groupBy("tree", "bucket").applyInArrow(_builder(width), NODE), "tree_nodes"))
        width *= SPAN
        leaves = tiers[-1].where(F.col("top") & (F.col("size") > width))
        if leaves.isEmpty():
            return tiers


def tree_tops(tiers: list[DataFrame]) -> DataFrame:
    """The top node of every tree."""
    return reduce(DataFrame.unionByName, [t.where(WHOLE).select("tree", "digest") for t in tiers])


def _siblings(made: list[list[Node]]) -> list[list[dict[str, str]]]:
    """For each node of each level but the top: the digests beside it within its parent's interval."""
    found = []
    for level, above in zip(made, made[1:]):
        beside, at = [], 0
        for parent in above:
            run = []
            while at < len(level) and level[at].hi <= parent.hi:
                run.append(level[at])
                at += 1
            for own in run:
                left, right = [n.digest for n in run if n.hi <= own.lo], [n.digest for n in run if n.lo >= own.hi]
                beside.append({"before": "".join(left), "after": "".join(right)})
        found.append(beside)
    return found


def attach_steps(rows: DataFrame, tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Give each row the siblings of its leaf and of all nodes that contain it, lowest level first.

    `rows` has tree, lo and any other columns; `above` has tree, subroot and steps, those
    that lead from the top of each tree further up. Adds the columns subroot and steps.
    """
    known = None
    for tier, nodes in reversed(list(enumerate(tiers))):
        bucket = _bucket(SPAN**tier)
        tops = nodes.where(WHOLE).join(above, "tree").select("tree", "bucket", "subroot", "steps")
        known = tops if known is None else tops.unionByName(known.select("tree", bucket.alias("bucket"), "subroot", "steps"))
        members = rows if tier == 0 else nodes.where("level = 0").select("tree", "lo").toDF("tree", "lo")

        def attach(own: pa.Table, containing: pa.Table) -> pa.Table:
            made, further = {}, None
            for n in sorted(containing.to_pylist(), key=lambda n: (n["level"] or 0, n["lo"] or 0)):
                if n["digest"] is None:
                    further = n
                else:
                    made.setdefault(n["level"], []).append(Node(n["lo"], n["hi"], n["digest"]))
            beside, place = _siblings(list(made.values())), {n.lo: i for i, n in enumerate(made[0])}
            steps = []
            for at in (place[lo] for lo in own.column("lo").to_pylist()):
                steps.append([level[at // FANOUT**i] for i, level in enumerate(beside)] + further["steps"])
            subroots = pa.array([further["subroot"]] * len(steps), pa.string())
            return own.drop_columns("bucket").append_column("subroot", subroots).append_column("steps", pa.array(steps, ARROW_STEPS))

        schema = T.StructType([*members.schema, T.StructField("subroot", T.StringType()), T.StructField("steps", STEPS)])
        containing = nodes.select("tree", "bucket", "level", "lo", "hi", "digest").unionByName(known, allowMissingColumns=True)
        groups = members.withColumn("bucket", bucket).groupBy("tree", "bucket")
        known = groups.cogroup(containing.groupBy("tree", "bucket")).applyInArrow(attach, schema)
    return known


def folded(digest: Column, steps: Column) -> Column:
    """The top that a digest leads to with the siblings on its way."""
    return F.aggregate(steps, digest, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings on the way, in order."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _ranked(rows: DataFrame, order: list[str | Column]) -> DataFrame:
    """rows with lo and hi, their rank in their tree and the next, and size, the tree's number of rows.

    Each tree's first number and size reach its rows by blocks of numbers, so that a tree
    with most of the rows is spread over many tasks.
    """
    numbered = arrival_sequence(rows, ["tree", *order]).withColumn("block", F.expr(f"seq DIV {SPAN}"))
    trees = numbered.groupBy("tree").agg(F.min("seq").alias("first"), F.count("*").alias("size"))
    blocks = trees.withColumn("block", F.explode(F.expr(f"sequence(first DIV {SPAN}, (first + size - 1) DIV {SPAN})")))
    lo = F.col("seq") - F.col("first")
    return numbered.join(blocks, ["tree", "block"]).withColumns({"lo": lo, "hi": lo + 1}).drop("seq", "first", "block")


def prove_rows(rows: DataFrame, tree: str, order: list[str], digest: str) -> DataFrame:
    """Build hash trees over the rows' digests, and give each row what leads from it to the root.

    Rows with the same value in column `tree`, nulls included, form a tree, in ascending
    `order`, nulls first; rows that tie in it are ordered by digest, so equal rows can
    stand for each other. Trees are ordered by their value, null first. Returns the rows
    with subroot (the top of their tree), root, and steps (the digests before and after
    each node on the way up). An empty table gives an empty table.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = stored(rows.select(key.alias("tree"), F.col(digest).alias("digest"), F.struct("*").alias("row")), "row_digests")
    ranked = _ranked(leaves, [*[F.col("row")[c].asc_nulls_first() for c in order], "digest"])
    tiers = build_tiers(ranked)
    tops = _ranked(tree_tops(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("own"), "digest"), ["own"])
    top_tiers = build_tiers(tops)
    root = F.lit(None).cast("string").alias("root")
    if found := tree_tops(top_tiers).first():
        root = F.lit(found["digest"]).alias("root")
    end = tree_tops(top_tiers).select("tree", F.lit("").alias("subroot"), F.array().cast(STEPS).alias("steps"))
    above = attach_steps(tops.select("tree", "lo", "own", "digest"), top_tiers, end).select(F.col("own").alias("tree"), F.col("digest").alias("subroot"), "steps")
    return attach_steps(ranked.select("tree", "lo", "row"), tiers, above).select("row.*", "subroot", root, "steps")
