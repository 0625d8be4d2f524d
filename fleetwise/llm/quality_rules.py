"""Quality rules whose thresholds follow the corpus.

Each text is measured: words, characters of words, signs, repeated lines and
repeated runs of three words. A quantile sketch of each measure is kept for every
language and source; a document fails where a measure lies far above what is
usual in its own group. Sketches merge, so a small source borrows the thresholds
of its language, and a small language those of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.store import stored

#: ASCII white space, as a regular expression for one or more.
SPACES = "[\\x20\\x09-\\x0D]+"
#: Rates that are judged, each with the least distance from the median that counts as far.
RATES = {"sign_rate": 0.1, "dup_line_rate": 0.3, "repeat_rate": 0.1, "word_length": 2.0}
#: Times the limit of the group around it that a group's limit can reach.
HIGHEST = 1.5


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def text_words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def _covered(words: Column) -> Column:
    """Words inside runs of three words that occur twice or more."""
    triple = lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))
    triples = F.array_sort(F.slice(F.transform(words, triple), 1, F.greatest(F.size(words) - 2, F.lit(0))))

    def places(t: Column) -> Column:
        """Sorted places of the runs that equal a neighbour in the order of their hashes."""
        same = lambda a, i: F.get(t, i - 1)["h"].eqNullSafe(a["h"]) | F.get(t, i + 1)["h"].eqNullSafe(a["h"])
        return F.array_sort(F.transform(F.filter(t, same), lambda a: a["i"]))

    # each run covers its three words, less those that the next run covers too
    count = lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return let(triples, lambda t: let(places(t), count))


def text_measures(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text.

    Words are what stands between ASCII white space. A null text has none.
    Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    measured = let(
        text_words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _covered(w).cast("long").alias("n_repeat_words"),
        ),
    )
    repeated = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return docs.withColumns(
        {
            "_words": measured,
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": repeated.cast("long"),
            "_lines": F.size(lines),
        }
    ).withColumns({n: F.col("_words")[n] for n in ("n_words", "word_chars", "n_repeat_words")}).drop("_words")


def _thresholds(measured: DataFrame, weight: int) -> DataFrame:
    """For each language and source the highest value of each rate that is still usual there.

    A group's own limit counts with its number of documents, and that of the larger group
    around it as `weight` documents more. It can't rise above HIGHEST times that one, so a
    group in which most documents are junk doesn't make junk usual.
    """
    sketches = [F.kll_sketch_agg_double(rate).alias(rate) for rate in RATES]
    by_source = stored(measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches), "rate_sketches")
    merged = [F.kll_merge_agg_double(rate).alias(rate) for rate in RATES]
    by_language = by_source.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = by_source.agg(F.sum("n").alias("n"), *merged)

    def usual(rate: str, far: float) -> Column:
        quantile = lambda q: F.kll_sketch_get_quantile_double(F.col(rate), F.lit(q))
        spread = quantile(0.5) - quantile(0.1)
        return (quantile(0.5) + F.greatest(4 * spread, F.lit(far))).alias(rate)

    def blended(own: str, n: str, around: str) -> Column:
        mean = lambda r: (F.col(own)[r] * F.col(n) + F.col(around)[r] * weight) / (F.col(n) + weight)
        return F.struct(*[F.least(mean(r), HIGHEST * F.col(around)[r]).alias(r) for r in RATES])

    limits = lambda df, *keys: df.where("n > 0").select(*keys, "n", F.struct(*[usual(*r) for r in RATES.items()]).alias("limits"))
    source = limits(by_source, F.col("lang").alias("l"), F.col("source").alias("s"))
    language = limits(by_language, F.col("lang").alias("l2")).select("l2", F.col("n").alias("n2"), F.col("limits").alias("limits2"))
    whole = limits(overall).select(F.col("limits").alias("limits3"))
    # the last side is one row
    return (
        source.join(language, F.col("l").eqNullSafe(F.col("l2")))
        .join(F.broadcast(whole))
        .withColumn("limits2", blended("limits2", "n2", "limits3"))
        .select("l", "s", blended("limits", "n", "limits2").alias("limits"))
    )


def judge_documents(docs: DataFrame, weight: int = 200) -> DataFrame:
    """Judge each document by fixed base rules and by thresholds of its language and source.

    docs needs doc_id, text, lang and source; other columns are ignored. Returns
    one row per input row: doc_id, the measures of text_measures, base_failed
    (fewer than 50 words, or over half of them in repeated runs), failed_rates
    (names of the rates that are unusual for the group) and kept (neither). Null
    languages and sources form groups of their own. A source's thresholds lean on
    those of its language, and these on the corpus, as if that had `weight` documents
    among its own. A text without words fails the base rules.
    """
    words = F.greatest("n_words", F.lit(1))
    measured = stored(
        text_measures(docs.select("doc_id", "text", "lang", "source"))
        .withColumns(
            {
                "sign_rate": F.col("n_symbols") / words,
                "dup_line_rate": F.col("n_dup_lines") / F.greatest("_lines", F.lit(1)),
                "repeat_rate": F.col("n_repeat_words") / words,
                "word_length": F.col("word_chars") / words,
            }
        )
        .drop("text", "_lines"),
        "text_measures",
    )
    limits = _thresholds(measured, weight)
    failed = F.array_compact(F.array(*[F.when(F.col(r) > F.col("limits")[r], F.lit(r)) for r in RATES]))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")))
        .withColumns({"base_failed": base_failed, "failed_rates": failed})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rates") == 0))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "failed_rates",
        )
    )
