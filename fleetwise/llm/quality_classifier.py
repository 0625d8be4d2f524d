"""Quality grades by ordinal regression.

A cumulative-link model has one weight for each hashed feature of a text and one
threshold between each two neighbouring grades: P(grade >= k) is the logistic
function of the text's score less the k-th threshold. Scores are sums over the
distinct words and signs of a text, so a single telling word counts in a long
text as in a short one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.store import kept_by_worker
from fleetwise.llm.words import LOWER

FEATURES = 1 << 18
SHAPE_WEIGHT = 8
#: Texts that a feature must stand in to get a weight, however many texts there are.
LEAST_TEXTS = 5
_UPPER = bytes(range(65, 91))
_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_LETTERS = bytes(LOWER[c] if c > 127 or chr(c).isalpha() else 32 for c in range(256))
#: Words whose feature numbers a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 50_000


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = number = zlib.crc32(word) % FEATURES
        return number


def features(text: str | None) -> np.ndarray:
    """Feature numbers of a text: its distinct words, their beginnings, and its shape.

    The shape is in eighths how far it repeats word pairs, shouts and uses signs;
    each of these counts as much as SHAPE_WEIGHT words.
    """
    data = (text or "").encode()
    words = data.translate(_LETTERS).split()
    size = max(1, len(data))
    shares = {
        b"pairs": len(set(zip(words, words[1:]))) / max(1, len(words) - 1),
        b"upper": 1 - len(data.translate(None, _UPPER)) / size,
        b"signs": 1 - len(data.translate(None, _SIGNS)) / size,
        b"length": len(words).bit_length() / 8,
    }
    shape = [b"%b=%d %d" % (name, round(8 * share), i) for name, share in shares.items() for i in range(SHAPE_WEIGHT)]
    begins = {w[:6] + b"-" for w in set(words) if len(w) > 6}
    numbers = kept_by_worker("feature numbers", _Numbers)
    return np.array([numbers[w] for w in [*set(words), *begins, *shape]], np.int32)


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, found: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1 and up."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[found].sum(), -30, 30)))


def fit_ordinal(
    rows: list[np.ndarray], grades: np.ndarray, levels: int, rounds: int = 12, rate: float = 0.2, decay: float = 1.0
) -> OrdinalModel:
    """Fit weights and ordered thresholds by stochastic gradient steps with AdaGrad rates.

    Features of fewer than LEAST_TEXTS texts would only tell those texts apart; their weights stay 0.
    Each other weight is drawn towards 0 by `decay`, shared out over the texts that have the feature:
    that holds back rare features whose texts don't agree, and hardly touches frequent ones.
    """
    texts = np.bincount(np.concatenate(rows), minlength=FEATURES)
    often, pull = texts >= LEAST_TEXTS, decay / np.maximum(texts, 1)
    rows = [r[often[r]] for r in rows]
    weights, squares = np.zeros(FEATURES), np.ones(FEATURES)
    shares = np.array([np.mean(grades >= k) for k in range(1, levels)]).clip(0.01, 0.99)
    thresholds = np.minimum.accumulate(np.log(1 / shares - 1)[::-1])[::-1].copy()
    steps, shuffle = np.ones(levels - 1), np.random.Generator(np.random.PCG64(1))
    for _ in range(rounds):
        for i in shuffle.permutation(len(rows)):
            found = rows[i]
            tails = 1 / (1 + np.exp(np.clip(thresholds - weights[found].sum(), -30, 30)))
            # P(grade = k) is the difference of neighbouring tails; its log has this gradient for each tail's argument
            around = np.concatenate(([1.0], tails, [0.0]))
            k = int(grades[i])
            chance = max(around[k] - around[k + 1], 1e-9)
            slope = np.zeros(levels + 1)
            slope[k] += around[k] * (1 - around[k]) / chance
            slope[k + 1] -= around[k + 1] * (1 - around[k + 1]) / chance
            slope = slope[1:-1]
            up = slope.sum()
            squares[found] += up * up
            weights[found] += rate * (up - pull[found] * weights[found]) / np.sqrt(squares[found])
            steps += slope * slope
            thresholds = np.maximum.accumulate(thresholds - rate * slope / np.sqrt(steps))
    return OrdinalModel(weights, thresholds)


def fit_quality_model(docs: DataFrame, grades: DataFrame, levels: int = 3, sample: int = 12_000) -> OrdinalModel | None:
    """Fit on documents that have a grade from 0 to levels - 1.

    docs needs doc_id and text, grades doc_id and grade. The model is fitted on a
    bounded sample: about `sample` graded documents, chosen by a hash of doc_id.
    Grades that are null or out of range are ignored. Without any graded document
    there is no model (None).
    """
    graded = grades.select("doc_id", "grade").where(F.col("grade").between(0, levels - 1))
    total = graded.count()
    part = F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = graded.where(part * total < sample)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t).astype(np.int32).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "grade": batch["grade"], "found": found})

    rows = (
        docs.select("doc_id", "text").join(chosen, "doc_id")
        .mapInPandas(run, "doc_id long, grade int, found binary")
        .toPandas()
        .sort_values(["doc_id", "grade", "found"])
    )
    if rows.empty:
        return None
    return fit_ordinal([np.frombuffer(f, np.int32) for f in rows["found"]], rows["grade"].to_numpy(), levels)


def score_quality(docs: DataFrame, model: OrdinalModel | None, least: float = 0.5) -> DataFrame:
    """Add expected_grade, p_top (chance of the highest grade) and kept to each document.

    docs needs text; all its columns are kept, and those of the same three names
    are replaced. kept is p_top >= least. A null or empty text is scored like any
    other, by its lack of words. Without a model the grades are null and all
    documents are kept.
    """
    names = ["expected_grade", "p_top", "kept"]
    if model is None:
        missing = [F.lit(None).cast("double"), F.lit(None).cast("double"), F.lit(True)]
        return docs.withColumns(dict(zip(names, missing)))
    # one struct column, so that the text is scored once
    return (
        docs.drop(*names)
        .withColumn("_score", _scores(docs, model))
        .withColumns({"expected_grade": F.col("_score.expected_grade"), "p_top": F.col("_score.p_top")})
        .drop("_score")
        .withColumn("kept", F.col("p_top") >= least)
    )


def drop_poor_documents(docs: DataFrame, model: OrdinalModel | None, least: float = 0.5) -> DataFrame:
    """Keep the documents whose chance of the highest grade is at least `least`, with all their columns."""
    return docs if model is None else docs.where(_scores(docs, model)["p_top"] >= least)


def _scores(docs: DataFrame, model: OrdinalModel) -> Column:
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, p_top double")
    def score(texts: pd.Series) -> pd.DataFrame:
        tails = np.array([sent.value.tails(features(t)) for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "p_top": tails[:, -1]})

    return score("text")
