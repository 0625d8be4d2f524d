"""Personal data in texts: exact formats, and secrets that a classifier picks.

Emails, IP addresses, card and phone numbers are found by format and checks. For
the rest, broad patterns propose spans that may overlap, and boosted trees judge
them by their form and by the words before them. The trees learn only from spans
whose nature is plain: checked formats and well-known key formats against dates,
versions, prices and card numbers with a wrong check digit. As a corpus may hold few
of these, filled-in forms of both kinds are added. The score above which a span is
taken is set on spans held out from the trees.

All of it is built-in functions and Spark ML, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm.quality_rules import let
from fleetwise.llm.store import stored

#: Kinds in the order of results, each with its pattern. Runs that can't give back
#: characters are possessive (++), and a match starts at the start of such a run or
#: where the last match ended; both keep long texts linear without changing matches.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Broad patterns for the rest: runs of signs that hold a digit, passwords behind their name, and digits in groups.
PROPOSALS = {
    "run": r"(?<![A-Za-z0-9+/_=@.-])[A-Za-z+/_=.-]*+[0-9@][A-Za-z0-9+/_=@.-]*+",
    "named": r"(?i)(?:password|passwd|passphrase|pwd)[\x20\"']{0,2}[:=][\x20\"']{0,2}[^\s\"',;]{4,}+",
    "groups": r"(?<![0-9])[0-9](?:[\x20().-]{0,2}[0-9])++",
}
#: A sign that every match of a pattern holds; all others hold a digit.
SIGNS = {"email": "@", "named": "[:=]"}
PLAIN_SECRET = r"^(?:AKIA[A-Z0-9]{16}|gh[a-z]_[A-Za-z0-9]{30,}|(?:password|passwd|secret|api_?key)=\S{6,}|[0-9a-f]{32,}|[0-9A-F]{32,})$"
PLAIN_HARMLESS = r"^(?:(?:19|20)[0-9]{2}[-/.][01]?[0-9][-/.][0-3]?[0-9]|[0-3]?[0-9][-/.][01]?[0-9][-/.](?:19|20)[0-9]{2}|v?[0-9]{1,3}(?:\.[0-9]{1,5}){1,2})$"
#: Forms with 1 where they are private: # stands for a digit, ~ for a small letter, ^ for a hex digit in capitals.
FORMS = [
    (1, "call me on (###) ###-#### today"),
    (1, "phone ###-###-#### or write"),
    (1, "her number is ###-##-#### as filed"),
    (1, "password: ~~~~~~~~~~~~ and more"),
    (1, "password=~~~~~~## for the account"),
    (1, "use ghp_~~~#~~~~#~~#~~~~~~#~~~~#~~~~~~#~~~~# here"),
    (1, 'token = "~#~~##~~#~~~##~#~~#~~##~~#~~~##~#~#~~##~" in the file'),
    (1, "key ^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^ was sent"),
    (1, "pay to DE## #### #### #### #### ## soon"),
    (1, "account GB##WEST############## at the bank"),
    (0, "on 20##-0#-1# it rained"),
    (0, "on 1#/0#/20## it rained"),
    (0, "between 19##-20## and later"),
    (0, "at 20##-0#-1#T1#:##:## the log"),
    (0, "version #.#.#### is out"),
    (0, "version v#.##.#-beta is out"),
    (0, "it costs $####.## in all"),
    (0, "it costs ###.###.### in all"),
    (0, "about ####### people live there"),
    (0, "see ~~~~~~/~~~~~_##.txt for more"),
    (0, "the book 978-#-##-######-# is old"),
    (0, "the ~~~~~~~~~-## engine"),
]
FILLED = 100
#: From this many spans of texts on, filled-in forms weigh more, so that their share in what the trees learn stays.
OUTWEIGHED = 20_000
TELLING = r"(?i)(?:pass|secret|token|key|mail|phone|call|card|account|login)\W{0,5}$"
FEATURES = [
    "chars", "digits", "upper", "lower", "switches", "dots", "dashes", "slashes", "spaces", "at",
    "groups", "longest", "first", "checks", "year", "named", "quoted", "told", "lettered",
]
SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"
NONE = f"CAST(array() AS {SPANS})"


def found_spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of pattern, with start and end in characters and what stands before."""
    empty = F.struct(F.lit(0).alias("at"), F.expr(NONE).alias("spans"))

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        fields = {"kind": F.lit(kind), "start": start, "end": end, "value": part["value"], "before": F.right(part["gap"], F.lit(24))}
        span = F.struct(*[column.alias(name) for name, column in fields.items()])
        return F.struct(end.alias("at"), F.array_append(so_far["spans"], span).alias("spans"))

    def positions(values: Column) -> Column:
        # the text between the matches; what follows the last one isn't needed
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        parts = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        return F.aggregate(parts, empty, add, lambda s: s["spans"])

    # most texts have no match, and the sign that every match holds is found faster than the match
    found = F.when(text.rlike(SIGNS.get(kind, "[0-9]")), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    return let(found, lambda v: F.when(F.size(F.coalesce(v, F.array())) == 0, F.expr(NONE)).otherwise(positions(v)))


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    in_range = lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False))
    return (
        F.when(span["kind"] == "ip", F.forall(F.split(span["value"], r"\."), in_range))
        .when(span["kind"] == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
        .when(span["kind"] == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _candidates(found: DataFrame) -> DataFrame:
    """One row per proposed span with its features; plain is 1 if it is known to be private, 0 if harmless, else null."""
    rows = found.select("row", "checked", F.explode("proposed").alias("span"))
    value, before = F.col("span.value"), F.col("span.before")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    digits = F.regexp_replace(value, "[^0-9]", "")
    card = F.length(digits).between(16, 19) & value.rlike(r"^[0-9\x20-]+$")
    checks = F.call_function("luhn_check", digits)
    runs = F.transform(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)), F.length)
    features = {
        "chars": F.length(value).cast("double"),
        "digits": count("[0-9]"),
        "upper": count("[A-Z]"),
        "lower": count("[a-z]"),
        "switches": count("[A-Za-z][0-9]|[0-9][A-Za-z]"),
        "dots": count(r"\."),
        "dashes": count("-"),
        "slashes": count("/"),
        "spaces": count("\x20"),
        "at": count("@"),
        "groups": F.size(runs).cast("double"),
        "longest": F.coalesce(F.array_max(runs), F.lit(0)).cast("double"),
        "first": F.coalesce(F.get(runs, F.lit(0)), F.lit(0)).cast("double"),
        "checks": F.when(card, F.when(checks, 1.0).otherwise(-1.0)).otherwise(0.0),
        "year": value.rlike(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])").cast("double"),
        "named": value.rlike("(?i)^(?:pass|pwd|secret|api_?key)").cast("double"),
        "quoted": before.rlike("[\"'=]$").cast("double"),
        "told": before.rlike(TELLING).cast("double"),
        "lettered": before.rlike("(?<![A-Za-z])[A-Z]{2}$").cast("double"),
    }
    in_checked = F.exists("checked", lambda c: _overlaps(c, F.col("span")))
    plain = F.when(F.col("in_checked") | value.rlike(PLAIN_SECRET), 1.0).when(value.rlike(PLAIN_HARMLESS) | (card & ~checks), 0.0)
    return rows.withColumns(features | {"in_checked": in_checked}).withColumn("plain", plain)


def _proposed(text: Column) -> Column:
    spans = F.concat(*[found_spans(text, kind, pattern) for kind, pattern in PROPOSALS.items()])
    return F.filter(spans, lambda p: F.length(p["value"]) >= 7)


def _filled_forms(spark: SparkSession) -> DataFrame:
    """The spans proposed in FORMS, each filled in FILLED times, with the nature of their form."""
    forms = F.array(*[F.struct(F.lit(float(plain)).alias("plain"), F.lit(form).alias("form")) for plain, form in FORMS])
    rows = spark.range(FILLED).select("id", F.inline(forms)).withColumn("row", F.xxhash64("form", "id"))

    def sign(c: Column, at: Column) -> Column:
        pick = lambda signs: F.substring(F.lit(signs), (F.pmod(F.xxhash64("row", at), F.lit(len(signs))) + 1).cast("int"), F.lit(1))
        return (
            F.when(c == "#", pick("0123456789"))
            .when(c == "~", pick("abcdefghijklmnopqrstuvwxyz"))
            .when(c == "^", pick("0123456789ABCDEF"))
            .otherwise(c)
        )

    text = F.array_join(F.transform(F.split("form", ""), sign), "")
    found = rows.select("row", "plain", text.alias("text")).select("row", "plain", _proposed(F.col("text")).alias("proposed"))
    spans = _candidates(found.withColumn("checked", F.expr(NONE))).drop("plain", "checked")
    return spans.join(found.select("row", "plain"), "row")


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features")


def _chance(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(_assembler().transform(rows))
    return scored.withColumn("chance", vector_to_array("probability")[1])


def _fitted(candidates: DataFrame, precision: float) -> tuple[GBTClassificationModel, float]:
    """Boosted trees and the least chance from which held-out spans are private in `precision` of cases."""
    known = candidates.where("plain IS NOT NULL").drop("checked")
    weight = max(1.0, known.count() / OUTWEIGHED)
    forms = _filled_forms(candidates.sparkSession).withColumn("weight", F.lit(weight))
    labelled = stored(known.withColumn("weight", F.lit(1.0)).unionByName(forms), "labelled_spans")
    held_out = F.pmod(F.xxhash64("span.value", F.lit(3)), F.lit(5)) == 0
    model = GBTClassifier(featuresCol="features", labelCol="plain", weightCol="weight", maxIter=12, maxDepth=4, seed=3).fit(
        _assembler().transform(labelled.where(~held_out))
    )
    # checked formats are taken anyway, so they say nothing about the other spans
    steps = (
        _chance(model, labelled.where(held_out & ~F.col("in_checked")))
        .groupBy(F.floor(F.col("chance") * 50).alias("step"))
        .agg(F.sum(F.col("plain") * F.col("weight")).alias("private"), F.sum("weight").alias("all"))
        .orderBy(F.desc("step"))
        .collect()
    )
    least, private, total = 1.0, 0.0, 0
    for row in steps:
        private, total = private + row["private"], total + row["all"]
        if private >= precision * total:
            least = row["step"] / 50
    return model, least


def find_personal_data(docs: DataFrame, precision: float = 0.95) -> DataFrame:
    """Find personal data in each text.

    docs needs doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id and spans, an array of kind, start and end in characters,
    in the order email, ip, card, phone, secret and then start. The first four kinds
    are matches that pass their check (parts of at most 255; 16 to 19 digits with a
    right check digit; 8 to 15 digits). Secrets are what the classifier adds and
    never overlap the others. A null text is empty.

    The classifier is fitted on FORMS and on all proposed spans whose nature is plain.
    """
    text = F.coalesce("text", F.lit(""))
    checked = F.concat(*[found_spans(text, kind, pattern) for kind, pattern in PATTERNS.items()])
    found = stored(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.filter(checked, _valid).alias("checked"),
            _proposed(text).alias("proposed"),
        ),
        "found_spans",
    )
    candidates = _candidates(found)
    model, least = _fitted(candidates, precision)
    kept = F.transform("checked", lambda s: s.dropFields("value", "before"))
    secret = F.struct(F.lit("secret").alias("kind"), F.col("span.start").alias("start"), F.col("span.end").alias("end"))
    chosen = (
        _chance(model, candidates.where("NOT in_checked").drop("checked"))
        .where(F.col("chance") >= least)
        .groupBy("row")
        .agg(*[F.sort_array(F.collect_list(F.when(F.col("span.kind") == kind, secret))).alias(kind) for kind in PROPOSALS])
    )
    # of overlapping spans the one proposed by the first pattern is taken
    for kind in ["named", "groups"]:
        apart = F.filter(kind, lambda g: ~F.exists("run", lambda r: _overlaps(g, r)))
        chosen = chosen.withColumn("run", F.concat("run", apart))
    secrets = chosen.select("row", F.array_sort("run").alias("secrets"))
    spans = F.concat(kept, F.coalesce("secrets", F.array().cast("array<struct<kind:string,start:int,end:int>>")))
    return found.join(secrets, "row", "left").select("doc_id", spans.alias("spans"))
