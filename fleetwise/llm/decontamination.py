"""Benchmark questions and answers found in documents.

One Aho-Corasick automaton over the benchmark's word windows scans each text
once. Words are compared after lower-casing A-Z and taking everything else in
ASCII but letters and digits as a separator; hits are mapped back to characters
of the original text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.words import LOWER

#: Windows that one automaton holds; a larger benchmark is scanned for in blocks.
BLOCK_WINDOWS = 200_000
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_WORDS = bytes(32 if c in _SEPARATORS else LOWER[c] for c in range(256))
_WORD = re.compile(rb"[^ ]+")
_built: dict[str, tuple] = {}


def _plain(text: str | None) -> bytes:
    """The text's bytes with one space for each separator: offsets stay the same."""
    return (text or "").encode().translate(_WORDS)


def _blocks(benchmark: DataFrame, window: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items with words, a bounded number of windows at a time."""
    block, windows = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        words = _plain(text).split()
        if words:
            block.append((item_id, b" ".join(words)))
            windows += max(1, len(words) - window + 1)
        if windows >= BLOCK_WINDOWS:
            yield block
            block, windows = [], 0
    if block:
        yield block


def _automaton(items: list[tuple[str, bytes]], window: int):
    """Numbers of the known words, and the automaton over windows written as such numbers."""
    import ahocorasick

    numbers: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set[str | None]] = {}
    for item_id, text in items:
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in text.split()]
        for i in range(max(1, len(ids) - window + 1)):
            holders.setdefault(tuple(ids[i : i + window]), set()).add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for ids, found in holders.items():
        automaton.add_word(ids, (len(ids), found))
    automaton.make_automaton()
    return numbers, automaton


def _scan(words: list[bytes], numbers: dict[bytes, int], automaton, runs: list[tuple[int, int]], items: set) -> None:
    """Add to runs (first word, end word) and items what occurs in words."""
    number = numbers.get
    for last, (size, found) in automaton.iter(tuple([number(w, 0) for w in words])):
        runs.append((last + 1 - size, last + 1))
        items |= found


def _joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _characters(text: str, plain: bytes, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Runs of words as character offsets in the original text."""
    bounds = [m.span() for m in _WORD.finditer(plain)]
    data, out, at, characters = text.encode(), [], 0, 0
    for first, end in runs:
        span = []
        for offset in (bounds[first][0], bounds[end - 1][1]):
            characters += len(data[at:offset].decode())
            at = offset
            span.append(characters)
        out.append({"start": span[0], "end": span[1]})
    return out


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find every run of `window` words that a document shares with a benchmark item.

    docs needs doc_id and text, benchmark item_id and text; other columns are
    ignored. An item of fewer words must occur as a whole; one without words is
    never found. Returns one row per input row: doc_id, n_words, n_hit (words
    inside any occurrence), items (sorted ids of the items found), spans (start
    and end of each found passage, in characters of the text). A null text has no
    words. Items without an id count for n_hit and spans only.

    The benchmark is sent to the tasks in blocks of BLOCK_WINDOWS windows, and a
    task holds the automaton of one block at a time.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(b) for b in _blocks(benchmark, window)]
    keys = [uuid.uuid4().hex for _ in blocks]  # a worker keeps the last automaton it built for its next tasks

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            found: list[tuple[list, set]] = [([], set()) for _ in texts]
            sizes = [0] * len(texts)
            for i, text in enumerate(texts) if not blocks else ():
                sizes[i] = len(_plain(text).split())
            for key, block in zip(keys, blocks):
                if key not in _built:
                    _built.clear()
                    _built[key] = _automaton(block.value, window)
                for i, text in enumerate(texts):
                    words = _plain(text).split()
                    sizes[i] = len(words)
                    _scan(words, *_built[key], *found[i])
            runs = [_joined(r) for r, _ in found]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "n_words": sizes,
                    "n_hit": [sum(e - s for s, e in r) for r in runs],
                    "items": [sorted(i for i in items if i is not None) for _, items in found],
                    "spans": [_characters(t, _plain(t), r) if r else [] for t, r in zip(texts, runs)],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Keep the documents that share no window with the benchmark, with all their columns.

    Rows that repeat a doc_id are kept or dropped together; rows without one stay.
    """
    hit = find_benchmark_passages(docs, benchmark, window).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti")
