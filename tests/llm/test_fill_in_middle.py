"""Rearranged texts against plain slicing, and back again. All texts are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fleetwise.llm import fill_in_middle
from fleetwise.llm.fill_in_middle import Piece

TEXTS = ["", None, "a", "é𝄞 b\nc", "has <S> inside", "x" * 3_000_000 + "é", " \t", "same", "same"]


def by_slicing(doc_id, text):
    text = text or ""
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    low, high = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h4 % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_written_as_by_slicing_and_come_back(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x", i) for i in range(90)] + [(7, "same", "x", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    written = fill_in_middle.rearrange_texts(docs)
    back = written.select("*", fill_in_middle.restored_text("written", "form").alias("back"), fill_in_middle.restored_sha256("written", "form").alias("back_sha256"))
    got = back.collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows)
    texts = {i: text or "" for i, text, _, _ in rows}
    for r in got:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["written"]) == by_slicing(r["doc_id"], texts[r["doc_id"]])
        assert r["written_sha256"] == hashlib.sha256(r["written"].encode()).hexdigest()
        assert r["back"] == texts[r["doc_id"]] and r["back_sha256"] == hashlib.sha256(r["back"].encode()).hexdigest()
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_missing_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id long, text string")
    assert fill_in_middle.rearrange_texts(docs).select("doc_id", "n").collect() == [(None, 9), (None, 9)]
    assert fill_in_middle.rearrange_texts(docs.limit(0)).select(F.count("*")).first()[0] == 0


@pytest.mark.parametrize("at", range(-1, 9))
def test_cutting_splits_descriptors_and_keeps_every_character(at):
    pieces = [Piece(0, 0, 3), Piece(1, 0, 3), Piece(0, 5, 2)]
    before, after = fill_in_middle.cut(pieces, at)
    whole = "".join(fill_in_middle.stream(pieces, "abcdefg"))
    assert "".join(fill_in_middle.stream(before, "abcdefg")) == whole[: max(at, 0)]
    assert "".join(fill_in_middle.stream(before + after, "abcdefg")) == whole
