"""Hash trees against a tree built from plain lists. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fleetwise.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(level, at, digest):
    """Top of a tree of digests, what lies beside the way up from one of them, and where a digest put in its place leads."""
    beside = []
    while len(level) > 1:
        run = level[at // 2 * 2 : at // 2 * 2 + 2]
        beside += [d for i, d in enumerate(run) if i != at % 2]
        digest = sha(*[digest if i == at % 2 else d for i, d in enumerate(run)])
        level, at = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)], at // 2
    return level[0], beside, digest


@pytest.fixture(params=[12, 2])
def levels(request, monkeypatch):
    """Also two levels at a time, so that small trees take several steps."""
    monkeypatch.setattr(merkle, "LEVELS", request.param)
    monkeypatch.setattr(merkle, "SPAN", 2**request.param)


def test_proofs_equal_those_of_plain_lists(spark, levels):
    sizes = {None: 1, "": 2, "de": 37, "en": 16, "é": 5}
    rows = [(i, lang, f"text {i}") for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "id long, tree string, text string").repartition(5)
    leaf = merkle.row_digest([F.col("id"), F.col("text")])
    proven = merkle.prove_rows(docs.withColumn("leaf", leaf), "tree", ["id"], "leaf")
    other = merkle.folded(F.lit("other"), F.col("steps"))
    got = {
        (r["tree"], r["id"]): (r["subroot"], r["root"], r["proof"], r["same"], r["other"])
        for r in proven.select("*", merkle.proof_digest(F.col("steps")).alias("proof"), merkle.folded(F.col("leaf"), F.col("steps")).alias("same"), other.alias("other")).collect()
    }
    leaves = {lang: [sha(f"{len(str(i))}:{i}", f"{len(f'text {i}')}:text {i}") for i in range(n)] for lang, n in sizes.items()}
    tops = [climb(leaves[lang], 0, "")[0] for lang in sizes]
    expected = {}
    for at, lang in enumerate(sizes):
        for i in range(sizes[lang]):
            subroot, near, inner = climb(leaves[lang], i, "other")
            root, far, outer = climb(tops, at, inner)
            expected[lang, i] = (subroot, root, sha(*near, *far), root, outer)
    assert got == expected


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", None), (None, None, None)], "id long, lang string, leaf_text string")
    rows = docs.withColumn("leaf", merkle.row_digest([F.col("id"), F.col("leaf_text")]))
    proven = merkle.prove_rows(rows, "lang", ["id"], "leaf")
    assert proven.where(merkle.folded(F.col("leaf"), F.col("steps")) == F.col("root")).count() == 4
    assert merkle.prove_rows(rows.limit(0), "lang", ["id"], "leaf").count() == 0


def test_a_missing_value_differs_from_every_text(spark):
    rows = spark.createDataFrame([("a", None), ("a", "-"), ("a", ""), (None, "a")], "a string, b string")
    assert rows.select(merkle.row_digest([F.col("a"), F.col("b")]).alias("d")).distinct().count() == 4
