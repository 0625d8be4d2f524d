"""Repeated lines, exact or with one word changed, cut from all but the earliest place.

Lines are compared as sequences of words. A line of enough words also repeats an
earlier one that differs by one word replaced, added or left out. Such pairs are
found through the deletion neighbourhood: every line gives a key for itself and
one for each way to leave out a word, and lines that share a key are neighbours.

Two things keep this small. Of two neighbours, the first or the last half is equal,
so only lines that share a half with another line give keys. And lines that share a
key don't meet pair by pair: each is compared with the earliest one under that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.quality_rules import let, text_words
from fleetwise.llm.store import stored


def _document_key() -> Column:
    """Tells rows apart that share a doc_id or have none; equal rows share it."""
    return F.xxhash64("doc_id", "text")


def _document_lines(docs: DataFrame, least_words: int, near_words: int) -> DataFrame:
    """Each line's place, hash and number of words, and hashes of its halves if it can have neighbours."""
    lines = docs.select("doc_id", _document_key().alias("key"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    words = lines.select("doc_id", "key", "line", text_words(F.col("content")).alias("words")).where(F.size("words") >= least_words)
    n = F.size("words")
    # a line one word shorter has halves of its own length
    sizes = F.array(F.floor(n / 2), F.floor((n - 1) / 2))
    ends = lambda k: F.array(
        F.xxhash64(F.lit(1), F.slice("words", F.lit(1), k.cast("int"))),
        F.xxhash64(F.lit(2), F.slice("words", (n - k + 1).cast("int"), k.cast("int"))),
    )
    halves = F.when(n >= near_words, F.array_distinct(F.flatten(F.transform(sizes, ends))))
    return words.select(F.struct("doc_id", "key", "line").alias("place"), F.xxhash64("words").alias("h"), n.alias("n"), halves.alias("halves"))


def _texts_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The words of the lines at the given places."""
    wanted = places.groupBy(F.col("place.doc_id").alias("d"), F.col("place.key").alias("k")).agg(F.collect_list("place.line").alias("wanted"))
    texts = docs.select("doc_id", _document_key().alias("key"), "text")
    chosen = lambda lines: F.transform("wanted", lambda i: F.struct(i.alias("line"), F.get(lines, i).alias("content")))
    return (
        texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("key") == F.col("k")))
        .select("doc_id", "key", F.explode(let(F.split("text", "\n"), chosen)).alias("l"))
        .select(F.struct("doc_id", "key", F.col("l.line").alias("line")).alias("place"), text_words(F.col("l.content")).alias("words"))
    )


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether two arrays of words differ by at most one word replaced, added or left out."""

    def common(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda v, w: v.eqNullSafe(w)), False)
        return F.when(differs == 0, F.size(x)).otherwise(differs - 1)

    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def _near_repeats(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """(place): first places of lines that have an earlier neighbour."""
    halves = distinct.where("halves IS NOT NULL").select("place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1")
    lines = stored(_texts_at(docs, halves.join(shared, "half").select("place").distinct()), "lines_with_equal_halves")

    # a first key is a sum over words, so leaving out a word takes no pass over the line
    codes = F.transform("words", lambda w: F.shiftright(F.xxhash64(w), 24))
    total = F.aggregate("codes", F.lit(0).cast("long"), lambda s, c: s + c)
    n = F.size("codes")
    keys = F.concat(
        F.array(F.struct(F.xxhash64("total", n).alias("variant"), F.lit(0).alias("out"))),
        F.transform("codes", lambda c, i: F.struct(F.xxhash64(F.col("total") - c, n - 1).alias("variant"), (i + 1).alias("out"))),
    )
    keyed = lines.select("place", codes.alias("codes")).withColumn("total", total).select("place", keys.alias("keys"))
    # most keys belong to a single line and lead nowhere, so only the others are moved along with their places;
    # no array is empty, and explode would compute each one again, several times over, to filter those out
    several = (
        keyed.select(F.explode_outer(F.array_distinct("keys.variant")).alias("variant"))
        .groupBy("variant")
        .agg(F.count("*").alias("lines"))
        .where("lines > 1")
        .select("variant")
    )
    likely = keyed.select("place", F.explode_outer("keys").alias("v")).select("place", "v.variant", "v.out").join(several, "variant")
    # reordered lines have equal sums, so the keys that are left are made anew from the words in sequence
    rest = lambda out: F.when(out == 0, F.xxhash64("words")).otherwise(
        F.xxhash64(F.slice("words", F.lit(1), out - 1), F.slice("words", out + 1, F.size("words")))
    )
    variants = stored(
        likely.groupBy("place")
        .agg(F.collect_list("out").alias("outs"))
        .join(lines, "place")
        .select("place", F.explode(F.transform("outs", lambda out: F.struct(rest(out).alias("variant"), out.alias("out")))).alias("v"))
        .select("place", "v.variant", "v.out"),
        "shared_variants",
    )
    # lines that leave out the same word's place differ in that word; a whole line is what others add a word to
    same = variants.groupBy("variant", "out").agg(F.min("place").alias("same"))
    across = same.groupBy("variant").agg(
        F.min(F.when(F.col("out") == 0, F.col("same"))).alias("whole"),
        F.min(F.when(F.col("out") > 0, F.col("same"))).alias("shortened"),
    )
    other = F.when(F.col("out") == 0, F.col("shortened")).otherwise(F.col("whole"))
    earlier = (
        variants.join(same, ["variant", "out"])
        .join(across, "variant")
        .select("place", F.least("same", other).alias("earlier"))
        .where("earlier < place")
        .distinct()
    )
    texts = lines.select(F.col("place").alias("p"), F.col("words").alias("earlier_words"))
    return (
        earlier.join(lines, "place")
        .join(texts, F.col("earlier") == F.col("p"))
        .where(one_word_apart(F.col("words"), F.col("earlier_words")))
        .select("place")
        .distinct()
    )


def drop_repeated_lines(docs: DataFrame, least_words: int = 2, near_words: int = 10) -> DataFrame:
    """Cut from each text the lines that repeat one in an earlier place.

    docs needs doc_id and text; all columns are kept, with text replaced, and
    n_lines and n_dropped added (or replaced). Places are ordered by doc_id and then
    by line. A line goes if an earlier one has the same words, or, from near_words
    words on, differs by one word; it goes also if that earlier line goes itself.
    Lines of fewer than least_words words always stay. A null text stays null and has
    no lines. Rows without a doc_id come first. Repeated rows count as one document
    and all keep the same lines.
    """
    lines = stored(_document_lines(docs, least_words, near_words), "document_lines")
    distinct = stored(
        lines.groupBy("h", "n").agg(F.min("place").alias("place"), F.count("*").alias("copies"), F.first("halves").alias("halves")),
        "distinct_lines",
    )
    near = _near_repeats(docs, distinct).withColumn("near", F.lit(True))
    repeated = distinct.drop("halves").join(near, "place", "left").where("copies > 1 OR near")
    first = repeated.select("h", "n", F.col("place").alias("first"), "near")
    dropped = (
        lines.select("place", "h", "n").join(first, ["h", "n"])
        .where("near OR place <> first")
        .groupBy(F.col("place.doc_id").alias("_doc"), F.col("place.key").alias("_key"))
        .agg(F.collect_set("place.line").alias("_dropped"))
    )
    kept = lambda parts: F.array_join(F.filter(parts, lambda _, i: ~F.array_contains("_dropped", i)), "\n")
    parts = F.split("text", "\n")
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(let(parts, kept))
    return (
        docs.drop("n_lines", "n_dropped")
        .withColumn("_document", _document_key())
        .join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_document") == F.col("_key")), "left")
        .withColumns(
            {
                "n_lines": F.coalesce(F.size(parts), F.lit(0)).cast("long"),
                "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
                "text": text,
            }
        )
        .drop("_document", "_doc", "_key", "_dropped")
    )
