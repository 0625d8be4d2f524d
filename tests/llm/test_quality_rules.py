"""Thresholds of the quality rules for sources of any size. All texts are made up for the tests."""

import random

import pytest

from fleetwise.llm import quality_rules


@pytest.mark.parametrize("documents", [20, 200, 2000])
def test_a_junk_source_is_judged_alike_at_every_size(spark, documents):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(5000)]
    text = lambda end="": " ".join(w + end for w in rng.choices(words, k=60))
    rows = [(i, text(), "en", "good") for i in range(3000)]
    rows += [(10_000 + i, text("&&&" if i % 10 < 6 else ""), "en", "junk") for i in range(documents)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"] for r in judged.where("kept").collect()}
    assert kept == {i for i, *_ in rows if i < 10_000 or i % 10 >= 6}
