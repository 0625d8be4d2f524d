"""Likelihood of texts under a hidden Markov language model.

A text is its words, A-Z in lower case, and an end token. Hidden states emit
symbols: the most frequent words are a symbol each, all others share symbols by
their last letters. Within a shared symbol a word has its add-one share of the
training count, with one share for all unseen words, so the chances of all
tokens add up to one.

Word counts cover all training texts. The most frequent words are sent to the
tasks; counts of the others reach the texts by a join. States are trained by
Baum-Welch: tasks add up expected counts over all training texts, which are
summed across partitions in every round.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.store import stored
from fleetwise.llm.words import lower_ascii

#: Words whose counts every task knows.
SENT_WORDS = 200_000
OWN_SYMBOLS = 500
SHARED_SYMBOLS = 500
SYMBOLS = 1 + OWN_SYMBOLS + SHARED_SYMBOLS  # 0 is the end of a text
STREAM_TOKENS = 400_000


@dataclass
class Vocabulary:
    """For sent words their symbol and log10(count + 1); for shared symbols log10 of all shares."""

    words: dict[bytes, tuple[int, float]]
    shares: np.ndarray
    end: float
    tokens: int
    types: int


def shared_symbol(word: bytes) -> int:
    return 1 + OWN_SYMBOLS + zlib.crc32(word[-3:]) % SHARED_SYMBOLS


def _word_counts(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch["text"]:
                counts.update(lower_ascii(text).split())
            yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})

    return docs.select("text").mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    # eighths of a doubling: few enough to collect, fine enough to find the least count of a sent word
    step = F.floor(F.log2("n") * 8)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect()
    least, taken = 10**6, 0
    for row in steps:
        taken += row["words"]
        if taken > SENT_WORDS:
            break
        least = row["step"]
    sent = counts.where(step >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    shared = F.crc32(F.substring("word", -3, 3)) % SHARED_SYMBOLS
    sizes = np.zeros(SHARED_SYMBOLS)
    tokens = types = 0
    for symbol, n, words in counts.groupBy(shared).agg(F.sum("n"), F.count("*")).collect():
        sizes[symbol] = n + words
        tokens, types = tokens + n, types + words
    words = {}
    for i, (word, n) in enumerate(zip(map(bytes, sent["word"]), sent["n"].tolist())):
        symbol = shared_symbol(word)
        if i < OWN_SYMBOLS:
            sizes[symbol - 1 - OWN_SYMBOLS] -= n + 1
            symbol = 1 + i
        words[word] = symbol, float(np.log10(n + 1))
    shares = np.concatenate((np.zeros(1 + OWN_SYMBOLS), np.log10(sizes + 1)))
    return Vocabulary(words, shares, float(np.log10(texts + 1)), tokens + texts, types + (texts > 0))


def _encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as symbols, with its sums over sent words and the list of its other words."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = sent.value
        task, row = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            out = []
            for text in batch["text"]:
                words = lower_ascii(text).split()
                found = [known.words.get(w) for w in words]
                rest = Counter([w for w, f in zip(words, found) if f is None])
                symbols = np.array([shared_symbol(w) if f is None else f[0] for w, f in zip(words, found)] + [0], np.uint16)
                logs = np.array([0.0 if f is None else f[1] for f in found] + [known.end])
                shared = symbols > OWN_SYMBOLS
                within = logs[shared].sum() - known.shares[symbols].sum()
                seen = len(words) - rest.total() + (known.tokens > 0)
                others = [{"word": w, "n": n} for w, n in rest.items()]
                out.append((task + row, len(symbols), seen, logs.sum(), within, symbols.tobytes(), others))
                row += 1
            columns = ["row", "n_tokens", "seen", "logs", "within", "symbols", "others"]
            found = pd.DataFrame(out, columns=columns)
            found.insert(0, "held_out", batch["held_out"].to_numpy())
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield found

    return docs.mapInPandas(
        run,
        "doc_id long, held_out boolean, row long, n_tokens long, seen long, logs double, within double, "
        "symbols binary, others array<struct<word:binary,n:long>>",
    )


@dataclass
class States:
    """Chances of the first state, of the next state by state, and of states' symbols (symbol, state)."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def starting_states(frequency: np.ndarray, states: int) -> States:
    """States that stay for long and prefer different symbols at random."""
    random = np.random.Generator(np.random.PCG64(6))
    emit = (frequency[:, None] + 1e-6) * np.exp(random.standard_normal((len(frequency), states)))
    move = 0.9 * np.eye(states) + 0.1 / states
    return States(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def expected_counts(symbols: np.ndarray, model: States) -> np.ndarray:
    """Expected counts of first states, moves and symbols, over texts written one after another.

    The tokens are cut into equal streams that run side by side. A stream that
    starts within a text starts from any state; after an end token the next text
    starts.
    """
    states = len(model.first)
    streams = max(1, min(2000, len(symbols) // 100))  # long enough to learn from what follows what
    steps = -(-len(symbols) // streams)
    # the last streams are filled up with ends of texts, which are taken off below
    x = np.zeros(streams * steps, np.int64)
    x[: len(symbols)] = symbols
    x = np.ascontiguousarray(x.reshape(streams, steps).T)
    first, move = model.first.astype(np.float32)[:, None], model.move.astype(np.float32)
    emit = np.ascontiguousarray(model.emit.T, np.float32)
    ended = x == 0
    forward = np.empty((steps, states, streams), np.float32)
    ahead = np.zeros_like(forward)
    scale = np.empty((steps, streams), np.float32)
    state = np.full((states, streams), 1 / states, np.float32)
    for t in range(steps):
        if t:
            state = move.T @ state
            state[:, ended[t - 1]] = first
        state = state * emit[:, x[t]]
        scale[t] = state.sum(axis=0)
        state /= scale[t]
        forward[t] = state
    back = np.ones((states, streams), np.float32)
    emitted, begun = np.zeros((states, len(emit[0]))), np.zeros(states)
    for t in range(steps - 1, -1, -1):
        held = forward[t] * back
        held /= held.sum(axis=0)
        for s in range(states):
            emitted[s] += np.bincount(x[t], held[s], len(emit[0]))
        if t:
            starts = ended[t - 1]
            begun += held[:, starts].sum(axis=1)
            ahead[t] = emit[:, x[t]] * back / scale[t]
            back = move @ ahead[t]
            back[:, starts] = (first * ahead[t][:, starts]).sum(axis=0)
            ahead[t][:, starts] = 0
    moves = np.einsum("tir,tjr->ij", forward[:-1], ahead[1:], optimize=True) * move
    filled = x.size - len(symbols)
    emitted[:, 0] *= 1 - filled / max(1.0, emitted[:, 0].sum())
    return np.concatenate((begun, moves.ravel(), emitted.T.ravel()))


def _trained(encoded: DataFrame, states: int, rounds: int) -> States:
    """Baum-Welch rounds over all texts that are not held out."""
    symbols = encoded.where("NOT held_out").select("symbols")

    def totals(count) -> np.ndarray:
        """Sum count(symbols) over all texts: within a task, then across partitions."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = 0.0
            for batch in batches:
                tokens = np.frombuffer(b"".join(batch["symbols"]), np.uint16)
                for at in range(0, len(tokens), STREAM_TOKENS):
                    total = total + count(tokens[at : at + STREAM_TOKENS])
            if np.ndim(total):
                yield pd.DataFrame({"i": np.arange(len(total)), "n": total})

        sums = symbols.mapInPandas(run, "i int, n double").groupBy("i").agg(F.sum("n").alias("n")).toPandas()
        return sums.sort_values("i")["n"].to_numpy()

    frequency = totals(lambda tokens: np.bincount(tokens, minlength=SYMBOLS).astype(float))
    if not len(frequency):
        return starting_states(np.full(SYMBOLS, 1 / SYMBOLS), states)
    model = starting_states(frequency / frequency.sum(), states)
    for _ in range(rounds):
        counts = totals(lambda tokens, model=model: expected_counts(tokens, model))
        first, moves, emitted = np.split(counts, [states, states + states * states])
        # a small part of each symbol's overall frequency keeps every symbol possible in every state
        emitted = emitted.reshape(SYMBOLS, states) + (frequency + 1)[:, None] / frequency.sum()
        moves = moves.reshape(states, states) + 1
        model = States((first + 1) / (first + 1).sum(), moves / moves.sum(axis=1, keepdims=True), emitted / emitted.sum(axis=0))
    return model


def log_likelihoods(texts: list[np.ndarray], model: States) -> np.ndarray:
    """log10 of each symbol sequence's chance, by the scaled forward recursion over all texts side by side."""
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    tokens, total = np.concatenate([*texts, np.empty(0, np.uint16)]), np.zeros(len(texts))
    running = len(texts) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
    state = np.empty((0, len(model.first)))
    for t, texts_left in enumerate(running.tolist()):
        state = (model.first if t == 0 else state[:texts_left] @ model.move) * model.emit[tokens[starts[:texts_left] + t]]
        scale = state.sum(axis=1)
        total[:texts_left] += np.log10(scale)
        state = state / scale[:, None]
    out = np.empty(len(texts))
    out[order] = total
    return out


def score_texts(docs: DataFrame, held_out: Column, states: int = 6, rounds: int = 4) -> DataFrame:
    """Train on the texts that are not held out and score all.

    docs needs doc_id and text; other columns are used by held_out only. Returns
    one row per input row: doc_id, held_out, n_tokens (words and the end), n_known
    (tokens seen in training), train_tokens, base_score (log10 of the chance by
    add-one word frequencies) and score (log10 of the chance by the hidden Markov
    model). A null text is empty: its end alone is scored. Where held_out is null
    the row is trained on. With nothing to train on every word is unseen.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where("NOT held_out")
    counts = stored(_word_counts(training), "word_counts")
    vocabulary = _vocabulary(counts, training.count())
    encoded = stored(_encoded(rows, vocabulary), "encoded_texts")
    model = docs.sparkSession.sparkContext.broadcast(_trained(encoded, states, rounds))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [np.frombuffer(s, np.uint16) for s in batch["symbols"]]
            yield batch.drop(columns="symbols").assign(likelihood=log_likelihoods(texts, model.value))

    columns = ["doc_id", "held_out", "row", "n_tokens", "seen", "logs", "within", "symbols"]
    likely = encoded.select(*columns).mapInPandas(
        run,
        "doc_id long, held_out boolean, row long, n_tokens long, seen long, logs double, within double, likelihood double",
    )
    others = encoded.select("row", F.explode("others").alias("o")).select("row", "o.word", F.col("o.n").alias("times"))
    more = (
        others.join(counts, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("more_seen"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    all_shares = float(np.log10(vocabulary.tokens + vocabulary.types + 1))
    more_logs = F.coalesce("more_logs", F.lit(0.0))
    return likely.join(more, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("seen") + F.coalesce("more_seen", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more_logs - F.col("n_tokens") * all_shares).alias("base_score"),
        (F.col("likelihood") + F.col("within") + more_logs).alias("score"),
    )
