"""Packing tokenised documents into training sequences of a fixed length.

Packing works on the histogram of piece lengths, not on the pieces. Lengths are
placed longest first, each into the packs that are shortest so far, and equal
packs are kept as one pattern with a count. The patterns' places are then dealt
to the pieces by each piece's rank among those of its length, so the work after
tokenising is a join with a table whose size depends on the sequence length only.
"""

from __future__ import annotations

import heapq
import string
from array import array
from collections.abc import Iterator
from itertools import batched
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.llm.store import blocks, kept_by_worker

#: Words, and stretches of letters, whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS, REMEMBERED_PARTS = 750_000, 600_000
#: Documents whose tokens a task holds at a time, and stretches of letters that it encodes as one string.
BLOCK_DOCUMENTS, JOINED_PARTS = 500, 200
_PUNCTUATION = string.punctuation.encode()


class WordEncoder:
    """Token ids by a vocabulary that joins neither words nor letters with signs.

    Each word is put together once from the ids of its letters and of the signs that
    follow them, and then remembered. New stretches of letters are encoded many at a time
    as one string, whose ids are dealt out by the tokens that end a word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        tokens = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[i for token, i in tokens.items() if suffix and token.endswith(suffix)]] = True
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {b"": b""}

    def _encode(self, parts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _learn_parts(self, letters: set[bytes], others: set[bytes]) -> None:
        if len(self.parts) > REMEMBERED_PARTS:
            self.parts = {b"": b""}
        single = list(others.difference(self.parts))
        runs = list(batched(letters.difference(self.parts), JOINED_PARTS))
        for run, ids in zip(runs, self._encode([b" ".join(run).decode() for run in runs])):
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) == len(run):
                found, ends = ids.tobytes(), ends.tolist()
                self.parts.update(zip(run, map(found.__getitem__, map(slice, [0, *ends], ends))))
            else:
                single += run
        for some in batched(single, 5000):
            self.parts.update(zip(some, [ids.tobytes() for ids in self._encode([part.decode() for part in some])]))

    def _learn_words(self, words: set[bytes]) -> None:
        letters, signs = [], []  # of each word
        for word in words:
            part = word.rstrip(_PUNCTUATION)
            if part.isalpha() or part.decode().isalpha():
                letters.append(part)
                signs.append(word[len(part) :])
            else:
                letters.append(b"")
                signs.append(word)
        self._learn_parts(set(letters), set(signs))
        known = self.parts.__getitem__
        self.words.update(zip(words, map(add, map(known, letters), map(known, signs))))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        # unlike that of str, the split of bytes keeps the separators 0x1C to 0x1F, which have tokens
        split = [t.encode().split() for t in texts]
        if new := set().union(*split).difference(self.words):
            if len(self.words) > REMEMBERED_WORDS:
                self.words, new = {}, set().union(*split)
            self._learn_words(new)
        for words in split:
            yield b"".join(map(self.words.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise each document, end it with end_id and cut it into pieces of at most `length` tokens.

    docs needs doc_id and text; other columns are ignored. tokenizer is the path
    of a vocabulary file for the tokenizers library whose tokens neither span white
    space nor mix letters with signs; every executor must be able to read it. Returns doc_id, start (tokens
    of the document before the piece), length, doc_tokens and ids (binary, as
    little-endian unsigned 32-bit integers). A null text counts as empty and
    gives the end token alone. Repeated rows give repeated pieces.
    """
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept_by_worker(f"tokens of {tokenizer}", lambda: WordEncoder(tokenizer))
        for batch in blocks(batches, BLOCK_DOCUMENTS):
            out = []
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), encoder.encode(batch["text"].fillna("").tolist())):
                ids += end
                total = len(ids) // 4
                out += [(doc_id, s, min(length, total - s), total, ids[4 * s : 4 * (s + length)]) for s in range(0, total, length)]
            columns = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def packing_patterns(histogram: dict[int, int], length: int) -> list[tuple[int, list[int]]]:
    """(count, lengths) patterns that hold every piece of the histogram in packs of at most `length`."""
    packs: list[tuple[int, int, int, list[int]]] = []  # the shortest pack comes first; made tells equal ones apart
    made = 0
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            if packs and packs[0][0] + size <= length:
                used, _, count, lengths = heapq.heappop(packs)
                taken = min(count, left)
                if taken < count:
                    heapq.heappush(packs, (used, made, count - taken, lengths))
            else:
                used, taken, lengths = 0, left, []
            heapq.heappush(packs, (used + size, made + 1, taken, [*lengths, size]))
            made += 2
            left -= taken
    return [(count, lengths) for _, _, count, lengths in sorted(packs, key=lambda p: p[1])]


def _places(histogram: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset, padded length) for each place of each pattern."""
    out, taken, sequence = [], dict.fromkeys(histogram, 0), 0
    for count, lengths in packing_patterns(histogram, length):
        used, offset = sum(lengths), 0
        padded = used if used & (used - 1) == 0 else length
        for size in lengths:
            out.append((size, taken[size], taken[size] + count, sequence, offset, padded))
            taken[size] += count
            offset += size
        sequence += count
    return out


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Give each piece a place in a sequence of at most `length` tokens.

    pieces needs doc_id, start and length (1 to `length`) and is read twice, so
    it should be stored. Adds sequence_id, offset and padded_length: sequences
    are padded to `length`, unless the tokens they hold are a power of two.
    Equal rows take different places. An empty table stays empty.
    """
    spark = pieces.sparkSession
    deals = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # a rank within one length needs no task to hold all pieces of that length: each deal is ranked by itself
    dealt = pieces.withColumn("_deal", F.pmod(F.xxhash64("doc_id", "start"), F.lit(deals)))
    counts = dealt.groupBy("length", "_deal").agg(F.count("*").alias("_n"))
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    before = Window.partitionBy("length").orderBy("_deal").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "_deal", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    places = spark.createDataFrame(
        _places(histogram, length),
        "length long, _from long, _to long, _sequence long, offset long, padded_length long",
    )
    rank = F.row_number().over(Window.partitionBy("length", "_deal").orderBy("doc_id", "start"))
    ranked = (
        dealt.withColumn("_rank", rank - 1)
        .join(firsts, ["length", "_deal"])
        .withColumn("_rank", F.col("_rank") + F.col("_first"))
    )
    return ranked.join(places, (ranked["length"] == places["length"]) & F.expr("_rank >= _from AND _rank < _to")).select(
        *[ranked[c] for c in pieces.columns],
        (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"),
        "offset",
        "padded_length",
    )
