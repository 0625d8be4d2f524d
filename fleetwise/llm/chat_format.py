"""Chat records of different layouts as one training format.

A record's layout is known by a fingerprint: the hash of its nested field paths.
Each known fingerprint selects a mapping to turns of a role and a text. Turns are
written between marks, and whatever a text holds that looks like a mark or
another control string is escaped, so that the turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Any of <|  [INST]  [/INST]  <s>  </s>  <<SYS>>  <</SYS>>, found by its first character.
CONTROL = r"([<\[])(?=\||/?INST\]|/?s>|</?SYS>>)"
TURNS = "array<struct<role:string,text:string>>"

_MESSAGES = "transform(variant_get(record, '$.messages', 'array<struct<role:string,content:string>>'), m -> struct(m.role AS role, m.content AS text))"
_SHARED = """transform(variant_get(record, '$.conversations', 'array<struct<from:string,value:string>>'), m -> struct(
    CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))"""
_SYSTEM = "struct('system' AS role, variant_get(record, '$.system', 'string') AS text)"
_PROMPT = """struct('user' AS role, variant_get(record, '$.prompt', 'string') AS text),
    struct('assistant' AS role, variant_get(record, '$.response', 'string') AS text)"""
_INSTRUCTION = """struct('user' AS role, concat_ws('\n\n', variant_get(record, '$.instruction', 'string'),
    nullif(variant_get(record, '$.input', 'string'), '')) AS text),
    struct('assistant' AS role, variant_get(record, '$.output', 'string') AS text)"""
#: Field paths of each known layout, in alphabetical order, and the SQL that makes turns of it.
LAYOUTS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": _MESSAGES,
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": _SHARED,
    "OBJECT<prompt, response>": f"array({_PROMPT})",
    "OBJECT<prompt, response, system>": f"array({_SYSTEM}, {_PROMPT})",
    "OBJECT<input, instruction, output>": f"array({_INSTRUCTION})",
    "OBJECT<instruction, output>": f"array({_INSTRUCTION})",
    "OBJECT<input, instruction, output, system>": f"array({_SYSTEM}, {_INSTRUCTION})",
}


def canonical_turns(records: DataFrame) -> DataFrame:
    """Replace each record by its turns.

    records needs record, a JSON object; its other columns are kept, and columns
    named fingerprint or turns are replaced. A null role or text counts as empty.
    Records of an unknown layout, without any message, null or not JSON get null turns,
    and their fingerprint tells which mapping is missing.
    """
    parsed = records.drop("fingerprint", "turns").withColumn("record", F.try_parse_json("record"))
    # scalar types don't matter: a field may hold null in one record and a text in the next
    paths = F.regexp_replace(F.schema_of_variant("record"), r": (?!OBJECT|ARRAY)\w+(\(\d+,\d+\))?", "")
    known = parsed.withColumn("fingerprint", F.xxhash64(paths))
    turns = F.lit(None).cast(TURNS)
    for layout, mapping in LAYOUTS.items():
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(layout)), F.expr(mapping)).otherwise(turns)
    whole = lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    return known.withColumn("turns", F.transform(turns, whole)).drop("record")


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Replace turns by formatted, the text to train on, and loss, the parts to learn.

    loss lists the start and end of each assistant text in formatted, in
    characters. Other columns are kept. Null turns give a null text and loss.
    """
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(START), F.replace(escaped(t["role"]), F.lit("\n"), F.lit("\\\n")), F.lit("\n")).alias("head"),
            escaped(t["text"]).alias("body"),
            (t["role"] == "assistant").alias("learn"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("loss"))

    def add(so_far: Column, part: Column) -> Column:
        first = so_far["at"] + F.length(part["head"])
        last = first + F.length(part["body"])
        span = F.struct(first.alias("start"), last.alias("end"))
        loss = F.when(part["learn"], F.array_append(so_far["loss"], span)).otherwise(so_far["loss"])
        return F.struct((last + len(END)).alias("at"), loss.alias("loss"))

    written = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return (
        conversations.withColumn("_parts", parts)
        .withColumns({"formatted": written, "loss": F.aggregate("_parts", start, add, lambda s: s["loss"])})
        .drop("_parts", "turns")
    )


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text was made of."""
    turn = r"(?s)^<\|im_start\|>((?:\\.|[^\\\n])*+)\n(.*)$"
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    read = lambda p, group: unescaped(F.regexp_extract(p, turn, group))
    return F.transform(parts, lambda p: F.struct(read(p, 1).alias("role"), read(p, 2).alias("text")))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, without escapes."""
    part = lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))
    return F.array_join(F.transform(loss, part), "")


def format_records(records: DataFrame) -> DataFrame:
    """Records of any known layout as training text with its loss mask."""
    return format_turns(canonical_turns(records))
