"""Texts rearranged so that a model learns to fill in their middle, and back again.

A text is cut in three: prefix, middle and suffix. What is written is a list of
descriptors, each naming a stretch of one of two buffers that never change: the
text, and the control strings. Cutting splits descriptors, arranging puts them in
another order, and only writing or hashing the result reads characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIGNS = "<P><S><M>"
PARTS = ("<P>", "<M>", "<S>")  # before the prefix, the middle and the suffix
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}  # which of the parts comes first, second and third
TEXT, SIGN = 0, 1
ROWS, STEP = 256, 1 << 20


class Piece(NamedTuple):
    buffer: int
    start: int
    length: int


def cut(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The descriptors before and from a position; one that spans it is split."""
    before, after = [], []
    for p in pieces:
        left = min(max(at, 0), p.length)
        before += [Piece(p.buffer, p.start, left)] if left else []
        after += [Piece(p.buffer, p.start + left, p.length - left)] if left < p.length else []
        at -= p.length
    return before, after


def arrange(parts: list[list[Piece]], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of a form, each behind its control string."""
    return [p for i in ORDERS[form] for p in (Piece(SIGN, SIGNS.index(PARTS[i]), len(PARTS[i])), *parts[i])]


def restore(written: str, form: str) -> list[Piece]:
    """Descriptors over a written text that give back the text it was made from."""
    if form == "plain":
        return [Piece(TEXT, 0, len(written))]
    order, at = ORDERS[form], 0
    signs = [at := written.index(PARTS[i], at) for i in order]
    ends = [*signs[1:], len(written)]
    parts = {i: Piece(TEXT, s + len(PARTS[i]), e - s - len(PARTS[i])) for i, s, e in zip(order, signs, ends)}
    return [parts[i] for i in range(len(order))]


def stream(pieces: list[Piece], text: str) -> Iterator[str]:
    """The characters that descriptors stand for, a bounded stretch at a time."""
    for buffer, start, length in pieces:
        for at in range(start, start + length, STEP):
            yield (text, SIGNS)[buffer][at : min(at + STEP, start + length)]


def digest(pieces: list[Piece], text: str) -> str:
    h = hashlib.sha256()
    for part in stream(pieces, text):
        h.update(part.encode())
    return h.hexdigest()


def describe(text: str, key: str, rearranged: int, suffix_first: int) -> tuple[str, int | None, int | None, list[Piece]]:
    """Form, length of prefix and middle, and descriptors of one text; all chances follow from the key alone."""
    drawn = hashlib.sha256(key.encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    whole = [Piece(TEXT, 0, len(text))]
    if not text or h3 % 100 >= rearranged or any(sign in text for sign in PARTS):
        return "plain", None, None, whole
    form = "spm" if h4 % 100 < suffix_first else "psm"
    low, high = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    head, suffix = cut(whole, high)
    prefix, middle = cut(head, low)
    return form, low, high - low, arrange([prefix, middle, suffix], form)


def rearrange_texts(docs: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20) -> DataFrame:
    """Each text as a prefix, a suffix and a middle that stands last.

    `rearranged` percent of the texts are cut, at two places drawn from the seed and
    doc_id; `suffix_first` percent of those have their suffix first ("spm"), the others
    their prefix ("psm"). Texts that are empty, missing or hold a control string stay as
    they are ("plain"). Returns a row for each row: doc_id, n (code points), form,
    prefix_chars and middle_chars (null if plain), written, written_sha256. Rows without a
    doc_id share one draw. Other columns are not read.
    """
    names = ["n", "form", "prefix_chars", "middle_chars", "written", "written_sha256"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    schema = T.StructType([docs.schema["doc_id"], *[T.StructField(n, T.LongType() if k == pa.int64() else T.StringType()) for n, k in zip(names, kinds)]])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part, rows = batch.slice(at, ROWS), []
                for doc_id, text in zip(*[part.column(i).to_pylist() for i in range(2)]):
                    text = text or ""
                    form, prefix, middle, pieces = describe(text, f"{seed}:{'' if doc_id is None else doc_id}", rearranged, suffix_first)
                    rows.append((len(text), form, prefix, middle, "".join(stream(pieces, text)), digest(pieces, text)))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(written, schema)


def restored_text(written: str | Column, form: str | Column) -> Column:
    """The text that a written text was made from."""

    @F.pandas_udf("string")
    def back(texts: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series(["".join(stream(restore(t, f), t)) for t, f in zip(texts, forms)], dtype=object)

    return back(written, form)


def restored_sha256(written: str | Column, form: str | Column) -> Column:
    """SHA-256 of the text that a written text was made from, without building that text."""

    @F.pandas_udf("string")
    def back(texts: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([digest(restore(t, f), t) for t, f in zip(texts, forms)], dtype=object)

    return back(written, form)
