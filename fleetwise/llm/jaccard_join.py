"""Documents that share most of their word n-grams, joined exactly.

Two documents link when the Jaccard similarity of their sets of distinct
n-word shingles reaches a bound; documents connected by links form a group.

The join filters by prefixes. Shingles are ordered by how many documents are
estimated to hold them, rare ones first; the estimates are counters of a fixed
number that all documents add to. In any fixed order two linked documents must
share a shingle among the first few of each, so a document whose first few occur
nowhere else is done. The others fall into families that can hold links. A
family is compared within tasks, split by size when large, with prefixes
that adapt: where a document's first shingles are common, its prefix is
lengthened by some places, and a partner must then share as many more shingles
of it before the full sets are compared.

Equal sets are one class from the start, so exact copies cost one document.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions.components import connected_components
from fleetwise.llm.store import blocks, stored
from fleetwise.llm.words import mix, shingle_set

#: Shingles that one task compares at a time.
TASK_SHINGLES = 2_000_000
#: Bits of a shingle that choose its counter, and tables of counters that one task adds up.
COUNTER_BITS, SUMMED_TABLES = 21, 16
#: Places by which a prefix can be lengthened.
MOST_MATCHES = 12


def _class_key(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _needed(size, percent: int):
    """Shingles that a set of this size shares at least with any set it links with."""
    return -(-percent * size // 100)


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _document_classes(docs: DataFrame, words: int) -> DataFrame:
    """Per document the size and the class of its set; one more row for each task counts shingles."""
    columns = ["doc_id", "n_shingles", "class", "code", "task", "counts"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in blocks(batches, 2000):
            sets = [shingle_set(t, words) for t in batch["text"]]
            keys = [_class_key(s) for s in sets]
            rows = {"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets], "class": keys}
            rows["code"] = pd.array([None if k is None else _code(k) for k in keys], "Int64")
            yield pd.DataFrame(rows).reindex(columns=columns)
            counts += np.bincount(_counters(np.concatenate(sets)), minlength=len(counts)).astype(np.uint32)
        yield pd.DataFrame({"task": [TaskContext.get().partitionId()], "counts": [zlib.compress(counts, 1)]}).reindex(columns=columns)

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, class binary, code long, task long, counts binary"
    )


def _code(key: bytes) -> int:
    """A class as a number, for the many rows that name it."""
    return int.from_bytes(key[:8], "little", signed=True)


def _estimated_counts(tables: DataFrame) -> np.ndarray:
    """The sum of all tasks' counters, added up a few tables at a time."""

    def total(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(1 << COUNTER_BITS, np.uint64)
        for table in group["counts"]:
            counts += np.frombuffer(zlib.decompress(table), np.uint32)
        return pd.DataFrame({"task": group["task"].min() // SUMMED_TABLES, "counts": [zlib.compress(np.minimum(counts, 2**32 - 1).astype(np.uint32), 1)]})

    last = tables.agg(F.max("task")).first()[0]
    while last:
        tables = stored(tables.groupBy(F.expr(f"task DIV {SUMMED_TABLES}")).applyInPandas(total, "task long, counts binary"), "shingle_counts")
        last //= SUMMED_TABLES
    found = tables.first()
    return np.frombuffer(zlib.decompress(found["counts"]), np.uint32) if found else np.zeros(1 << COUNTER_BITS, np.uint32)


def _matches(size, percent: int):
    """Shingles that two linked sets share at least within their prefixes, which are lengthened for that."""
    return 1 + (size - _needed(size, percent)) // 4


def _dealt(shingles: np.ndarray, codes: np.ndarray) -> pd.DataFrame:
    """(shingle, code, place, shared) rows; a shingle's rows meet at its place to find out whether several classes hold it.

    Where some documents share a shingle, two of them are enough for that. The others'
    rows are marked and dealt anywhere, so a very common shingle doesn't fill one place.
    """
    order = np.lexsort((codes, shingles))
    shingles, codes = shingles[order], codes[order]
    more = np.zeros(len(shingles), bool)
    more[2:] = shingles[2:] == shingles[:-2]
    place = np.where(more, mix(shingles ^ mix(codes.view(np.uint64))), shingles)
    return pd.DataFrame({"shingle": shingles.view(np.int64), "code": codes, "place": place.view(np.int64), "shared": more})


def _prefixes(docs: DataFrame, words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """(shingle, code) for the shingles of each class's prefix that other classes have in theirs; rows may repeat."""
    known = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = known.value
        for batch in blocks(batches, 2000):
            firsts, codes = [np.empty(0, np.uint64)], {}
            for text in batch["text"]:
                shingles = shingle_set(text, words)
                if not len(shingles) or (code := _code(_class_key(shingles))) in codes:
                    continue
                codes[code] = len(shingles) - _needed(len(shingles), percent) + _matches(len(shingles), percent)
                firsts.append(shingles[np.argsort(counts[_counters(shingles)], kind="stable")[: codes[code]]])
            yield _dealt(np.concatenate(firsts), np.repeat(np.array(list(codes), np.int64), np.array(list(codes.values()), np.int64)))

    dealt = docs.select("text").mapInPandas(run, "shingle long, code long, place long, shared boolean")
    here = Window.partitionBy("place")
    several = F.min("code").over(here) < F.max("code").over(here)
    return dealt.select("shingle", "code", (F.col("shared") | several).alias("shared")).where("shared").drop("shared")


def _candidates(prefixes: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The rows of prefixes whose class shares enough shingles with others to link with one of them.

    The sets that a set links with have at least as many shingles as it shares with them,
    which bounds how many matches they need. As classes go, others lose matches too.
    """
    smallest = sizes.select("code", F.expr(f"({percent} * n + 99) DIV 100").alias("n"))
    needs = smallest.groupBy("code").agg(F.min(F.expr(f"1 + (n - ({percent} * n + 99) DIV 100) DIV 4")).alias("least"))
    for _ in range(3):
        enough = prefixes.groupBy("code").agg(F.count("*").alias("held")).join(needs, "code").where("held >= least")
        kept = stored(prefixes.join(enough.select("code"), "code", "left_semi"), "shared_shingles")
        several = kept.groupBy("shingle").agg(F.min("code").alias("_min"), F.max("code").alias("_max")).where("_min < _max")
        prefixes = kept.join(several.select("shingle"), "shingle", "left_semi")
    return prefixes


def linked_pairs(sets: list[np.ndarray], percent: int, sought: list[bool] | None = None) -> list[tuple[int, int]]:
    """Links between the given sets, enough of them to connect all that are connected.

    With `sought`, links of a marked set with sets of at most its own size are enough.
    Each set is compared with those of at most its own size. A set's prefix is
    lengthened by the number of places that makes the estimated cost least: the
    sets listed under its shingles, plus comparing those that can hold as many of
    them as are required. Two sets must share the smaller requirement of both.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    size = np.array([len(sets[i]) for i in order])
    if len(size) < 2:
        return []
    _, ids, times = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(times, kind="stable")] = np.arange(len(times))
    times = np.sort(times)
    ends = np.cumsum(size)
    full = [np.sort(rank[ids[end - n : end]]) for n, end in zip(size, ends)]

    required, prefixes = np.ones(len(full), np.int64), []
    matches = np.arange(1, MOST_MATCHES + 1)
    for i, shingles in enumerate(full):
        first = len(shingles) - _needed(len(shingles), percent)
        listed = np.cumsum(times[shingles[: first + MOST_MATCHES]] - 1)
        listed = listed[np.minimum(first + matches, len(listed)) - 1]
        required[i] = 1 + np.argmin(listed + len(shingles) * listed / matches)
        required[i] = min(required[i], _needed(len(shingles), percent))
        prefixes.append(shingles[: first + required[i]])
    owner = np.repeat(np.arange(len(full)), [len(p) for p in prefixes])
    listed = np.concatenate(prefixes)
    by = np.argsort(listed, kind="stable")
    holders, begins = owner[by], np.searchsorted(listed[by], np.arange(len(times) + 1))

    links, group, mark = [], np.arange(len(full)), np.zeros(len(times), bool)
    for i, shingles in enumerate(full):
        own = prefixes[i][times[prefixes[i]] > 1]
        if not len(own) or sought and not sought[order[i]]:
            continue
        count = np.bincount(np.concatenate([holders[begins[s] : begins[s + 1]] for s in own]), minlength=i)[:i]
        near = np.flatnonzero((count >= np.minimum(required[:i], required[i])) & (100 * size[:i] >= percent * size[i]))
        near = near[group[near] != group[i]]
        if not len(near):
            continue
        mark[shingles] = True
        while len(near):
            some, near = near[:100], near[100:]
            both = np.add.reduceat(mark[np.concatenate([full[j] for j in some])].astype(np.int64), np.cumsum([0, *size[some[:-1]]]))
            for j in some[100 * both >= percent * (size[i] + size[some] - both)]:
                if group[j] != group[i]:
                    links.append((order[i], order[j]))
                    group[group == group[j]] = group[i]
            near = near[group[near] != group[i]]
        mark[shingles] = False
    return links


def _links(docs: DataFrame, classes: DataFrame, prefixes: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): links between classes, found by comparing each family within tasks."""
    spark = docs.sparkSession
    first = classes.where("class IS NOT NULL AND doc_id IS NOT NULL").groupBy("class", "code").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    near = _candidates(stored(prefixes.distinct(), "shared_shingles"), first, percent)
    hubs = near.groupBy("shingle").agg(F.min("code").alias("hub"))
    families = connected_components(near.join(hubs, "shingle").select("hub", "code"), "hub", "code")
    members = first.join(families.select(F.col("node").alias("code"), F.col("component").alias("family")), "code")
    # in a large family, a set meets only those of its band of sizes and of the next, which hold all that it can link with
    band = F.floor(F.log("n") / math.log(100 / (percent - 0.01))).cast("int")
    large = members.groupBy("family").agg((F.sum("n") > TASK_SHINGLES).alias("large"))
    members = members.join(large, "family").withColumn("band", F.explode(F.when(F.col("large"), F.array(band, band + 1)).otherwise(F.array(F.lit(-1)))))
    members = members.withColumn("sought", ~F.col("large") | (F.col("band") == band)).drop("large")
    groups = members.groupBy("family", "band").agg(F.ceil(F.sum("n") / TASK_SHINGLES).cast("int").alias("blocks"), F.sum("n").alias("all"))
    total = groups.agg(F.sum("all")).first()[0] or 0
    buckets = max(spark.sparkContext.defaultParallelism, -(-total // TASK_SHINGLES))
    block = F.pmod(F.xxhash64("class"), "blocks")
    placed = (
        members.join(groups, ["family", "band"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "doc_id",
            F.col("class").alias("expected"),
            "sought",
            F.when((F.col("blocks") == 1) & (F.col("band") == -1), F.pmod(F.xxhash64("family"), F.lit(buckets)))
            .otherwise(F.xxhash64("family", "band", F.least(block, "other"), F.greatest(block, "other")))
            .alias("place"),
        )
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets, sought = {}, {}
        for text, expected, is_sought in zip(group["text"], group["expected"], group["sought"]):
            shingles = shingle_set(text, words)
            if _class_key(shingles) == expected:  # rows may repeat a doc_id with another text
                sets[expected], sought[expected] = shingles, is_sought
        keys = list(sets)
        return pd.DataFrame([(keys[i], keys[j]) for i, j in linked_pairs(list(sets.values()), percent, list(sought.values()))], columns=["a", "b"])

    texts = docs.select("doc_id", "text").join(placed, "doc_id").select("place", "expected", "sought", "text")
    return texts.groupBy("place").applyInPandas(compare, "a binary, b binary")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least percent / 100.

    docs needs doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, n_shingles (size of its set) and component_id, the
    smallest doc_id that links lead to, its own included. A null text or one
    without words has an empty set and no links. Rows with equal sets belong
    together, so repeated rows get equal results. A row without a doc_id gets the
    component_id of rows with an equal set, or null if all of them lack one.
    """
    classes = stored(_document_classes(docs, words), "document_classes")
    counts = _estimated_counts(classes.where("counts IS NOT NULL").select("task", "counts"))
    prefixes = _prefixes(docs, words, percent, counts)
    links = stored(_links(docs, classes, prefixes, words, percent), "document_links")
    groups = connected_components(links, "a", "b").select(F.col("node").alias("class"), F.col("component").alias("root"))

    rows = classes.where("n_shingles IS NOT NULL").select("doc_id", "n_shingles", "class")
    first = rows.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("first"))
    rooted = first.join(groups, "class", "left").withColumn("root", F.coalesce("root", "class"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("class", "component_id")
    return rows.join(named, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the row with the smallest doc_id of each near-duplicate group, with all its columns.

    Rows that repeat a doc_id are kept or dropped together; rows without one stay.
    """
    groups = near_duplicate_groups(docs, words, percent)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
