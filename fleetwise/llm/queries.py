"""Each operator applied to the whole tables of a corpus folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm import decontamination, fill_in_middle, hmm, jaccard_join, language_id, line_dedup, main_text, packing, personal_data, quality_classifier, quality_rules
from fleetwise.llm.store import corpus_table, stored


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 % or more."""
    return jaccard_join.near_duplicate_groups(corpus_table(spark, root, "documents"), words=4, percent=85)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the number of their words that occur in benchmark items, ten in a row."""
    found = decontamination.find_benchmark_passages(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = corpus_table(spark, root, "documents")
    held_out = _remainder(4) == 2
    known = language_id.language_dictionaries(docs.where(~held_out))
    return language_id.predict_language(docs, known).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(corpus_table(spark, root, "documents"), vocabulary)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(stored(digests, "token_pieces"))


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings in three grades: 0 for toxic text, 1 for poor text, 2 for good text."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, and whether it is likely to be good."""
    docs = corpus_table(spark, root, "documents")
    model = quality_classifier.fit_quality_model(docs, graded_labels(corpus_table(spark, root, "labels")))
    return quality_classifier.score_quality(docs.select("doc_id", "text"), model).drop("text")


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """log10 likelihood of every document; a seventh of them is held out from training."""
    return hmm.score_texts(corpus_table(spark, root, "documents"), _remainder(7) == 2)


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether it passes the quality rules."""
    return quality_rules.judge_documents(corpus_table(spark, root, "documents"))


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts of personal data by kind, and where it stands."""
    kinds = list(personal_data.PATTERNS)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data.find_personal_data(corpus_table(spark, root, "documents")).select(
        "doc_id",
        *[count(kind) for kind in kinds],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier one."""
    return line_dedup.drop_repeated_lines(corpus_table(spark, root, "documents").select("doc_id", "text"))


def middle_last(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document with its middle moved to the end, and of the text rebuilt from that."""
    written = fill_in_middle.rearrange_texts(corpus_table(spark, root, "documents"))
    return written.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.col("written_sha256").alias("output_sha256"),
        fill_in_middle.restored_sha256("written", "form").alias("restored_sha256"),
    )


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(corpus_table(spark, root, "pages"))
