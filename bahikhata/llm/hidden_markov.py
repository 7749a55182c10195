"""A hidden Markov language model of whole texts.

Latent states emit word classes, and a class emits its words by their counts
in the corpus. The class of a word follows from its first and last letters, so
the states' tables have a fixed size, while word counts grow with the corpus
and stay sharded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .words import NOT_SPACE, hashes, mixed, slices, split

STATES, CLASSES, ROUNDS, PIECE = 8, 4096, 8, 64
#: The end of a text is a token and a class of its own.
SYMBOLS, END = CLASSES + 1, np.uint64(CLASSES << 51)
#: What every count gets added, and distinct words of a block of texts per shard of the counts.
ADDED, SHARD_WORDS = 0.1, 500_000


class States(NamedTuple):
    start: np.ndarray  # by state, at the start of a text and of a later piece
    move: np.ndarray
    emit: np.ndarray  # by class and state

    @staticmethod
    def guess() -> States:
        """Nearly even tables, with small differences from which the states part."""
        draw = np.random.default_rng(3)
        emit = np.exp(draw.normal(0, 0.5, (SYMBOLS, STATES)))
        move = np.full((STATES, STATES), 0.05 / (STATES - 1))
        np.fill_diagonal(move, 0.95)
        return States(np.full((2, STATES), 1 / STATES), move, emit / emit.sum(0))

    @staticmethod
    def estimate(counts: np.ndarray) -> States:
        """Tables from expected counts; rare classes are drawn towards their share in all states."""
        start, move, emit = np.split(counts, np.cumsum([2 * STATES, STATES * STATES]))
        start, move, emit = start.reshape(2, -1) + 1, move.reshape(STATES, -1) + 0.01, emit.reshape(SYMBOLS, -1)
        share = (emit.sum(1) + ADDED) / (emit.sum() + ADDED * SYMBOLS)
        emit = emit + 20 * share[:, None]
        return States(start / start.sum(1, keepdims=True), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Class (upper 13 bits) and hash of every token, and tokens per text: its words and the end."""
    words = split(texts, NOT_SPACE)
    d, s, e = words.data, words.starts, words.ends
    edge = sum(d[at].astype(np.uint64) << np.uint64(8 * i)
               for i, at in enumerate((s, np.minimum(s + 1, e - 1), np.maximum(e - 2, s), e - 1)))
    key = (mixed(edge) % np.uint64(CLASSES)) << np.uint64(51) | hashes(words) >> np.uint64(13) if len(s) else hashes(words)
    return np.insert(key, words.first[1:], END), words.per_row + 1


def blocks(docs: DataFrame) -> DataFrame:
    """Texts (``doc_id, text, training``) in blocks of a few megabytes, as arrays.

    ``word`` has the distinct tokens of a block in order and ``n`` their
    occurrences in training texts; ``token`` points into it, text after text.
    """
    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            key, length = tokens(batch.column("text"))
            word, token = np.unique(key, return_inverse=True)
            training = np.asarray(batch.column("training"))
            n = np.bincount(token, np.repeat(training, length), len(word)).astype(np.int64)
            cells = [x.tobytes() for x in (training, length.astype(np.int32), token.astype(np.int32), word, n)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 *(pa.array([x], pa.binary()) for x in cells)], ["block", "doc_id", "training", "length", "token", "word", "n"])
            block += 1

    return docs.mapInArrow(code, "block long, doc_id array<long>, training binary, length binary, token binary, word binary, n binary")


def expected_counts(states: States, symbol: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Forward-backward over texts of ``length`` symbols each, cut into pieces: expected starts, moves and emissions."""
    pieces = -(-length // PIECE)
    text = np.repeat(np.arange(len(length)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = (np.cumsum(length) - length)[text] + nth * PIECE
    size = np.minimum(length[text] - nth * PIECE, PIECE)
    order = np.argsort(-size, kind="stable")
    begin, size, later = begin[order], size[order], (nth[order] > 0).astype(int)
    live = np.searchsorted(-size, -np.arange(1, PIECE + 1), "right")  # pieces with a symbol at each step
    live = live[live > 0]
    move, emit = states.move.astype(np.float32), states.emit.astype(np.float32)
    at = [begin[:n] + t for t, n in enumerate(live)]
    seen = [emit[symbol[i]] for i in at]
    ahead, scale = [], []
    for t, n in enumerate(live):
        a = (states.start.astype(np.float32)[later] if t == 0 else ahead[-1][:n] @ move) * seen[t]
        scale.append(a.sum(1, keepdims=True))
        ahead.append(a / scale[-1])
    start, moved = np.zeros((2, STATES)), np.zeros((STATES, STATES))
    emitted = np.zeros((SYMBOLS, STATES))
    back = np.ones((live[-1], STATES), np.float32)
    state, which = [], []
    for t in range(len(live) - 1, -1, -1):
        state.append(ahead[t] * back)
        which.append(symbol[at[t]])
        if t:
            onward = seen[t] * back / scale[t]
            moved += ahead[t - 1][:live[t]].T @ onward
            back = np.ones((live[t - 1], STATES), np.float32)
            back[:live[t]] = onward @ move.T
    np.add.at(start, later, state[-1])
    state, which = np.concatenate(state), np.concatenate(which)
    for k in range(STATES):
        emitted[:, k] = np.bincount(which, state[:, k], SYMBOLS)
    return np.concatenate([start.ravel(), (moved * states.move).ravel(), emitted.ravel()])


def baum_welch(coded: DataFrame, rounds: int = ROUNDS) -> States:
    """Trains the states on all training texts; each round sums expected counts over all partitions."""
    states = States.guess()
    for _ in range(rounds):
        def expect(batches: Iterable[pa.RecordBatch], states: States = states) -> Iterator[pa.RecordBatch]:
            total = np.zeros(2 * STATES + STATES * STATES + SYMBOLS * STATES)
            for batch in batches:
                for training, length, token, word in zip(*(c.to_pylist() for c in batch.columns)):
                    training, length = np.frombuffer(training, bool), np.frombuffer(length, np.int32)
                    symbol = (np.frombuffer(word, np.uint64) >> np.uint64(51)).astype(np.int32)[np.frombuffer(token, np.int32)]
                    if training.any():
                        total += expected_counts(states, symbol[np.repeat(training, length)], length[training].astype(int))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

        cells = (coded.select("training", "length", "token", "word").mapInArrow(expect, "cell long, n double")
                 .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
        if cells.empty:
            break
        states = States.estimate(cells.sort_values("cell")["n"].to_numpy())
    return states


def training_counts(coded: DataFrame, shards: int) -> DataFrame:
    """Occurrences of each block's words in all training texts: ``block, shard, n`` in the order of the block's words.

    Words meet in their shard once per block, whatever their frequency. The
    first row of a shard also has ``classes``: training tokens of each class,
    then its distinct words.
    """
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                word, n = np.frombuffer(word, np.uint64), np.frombuffer(n, np.int64)
                shard = word % np.uint64(shards)
                order = np.argsort(shard, kind="stable")
                own, first = np.unique(shard[order], return_index=True)
                cells = [[x.tobytes() for x in np.split(a[order], first[1:])] for a in (word, n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.astype(np.int64)), pa.array([block] * len(own)), *(pa.array(c, pa.binary()) for c in cells)],
                    ["shard", "block", "word", "n"])

    def total(table: pa.Table) -> pa.Table:
        cells = table.column("word").to_pylist()
        word, at = np.unique(np.frombuffer(b"".join(cells), np.uint64), return_inverse=True)
        n = np.bincount(at, np.frombuffer(b"".join(table.column("n").to_pylist()), np.int64), len(word)).astype(np.int64)
        symbol = (word >> np.uint64(51)).astype(int)
        classes = np.concatenate([np.bincount(symbol, n, SYMBOLS), np.bincount(symbol, n > 0, SYMBOLS)]).astype(np.int64)
        ends = np.cumsum([len(c) // 8 for c in cells])
        return pa.table({"block": table.column("block"), "shard": table.column("shard"),
                         "n": pa.array([x.tobytes() for x in np.split(n[at], ends[:-1])], pa.binary()),
                         "classes": pa.array([classes.tolist()] + [None] * (len(cells) - 1), pa.list_(pa.int64()))})

    return (coded.select("block", "word", "n").mapInArrow(deal, "shard long, block long, word binary, n binary")
            .groupBy("shard").applyInArrow(total, "block long, shard long, n binary, classes array<long>"))


def log_likelihood(states: States, symbol: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Log10 probability of each text's symbols by the scaled forward recursion, exact over its whole length."""
    order = np.argsort(-length, kind="stable")
    begin, size = (np.cumsum(length) - length)[order], length[order]
    total, a = np.zeros(len(length)), np.broadcast_to(states.start[0], (len(length), STATES))
    live = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right")
    for t, n in enumerate(live):
        a = (a[:n] @ states.move if t else a[:n]) * states.emit[symbol[begin[:n] + t]]
        scale = a.sum(1)
        a = a / scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty_like(total)
    out[order] = total
    return out


def score_texts(spark: SparkSession, docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under a model of those where ``training`` holds.

    Tokens are the words between ASCII white space, A-Z in lower case, and an
    end. Returns per input row ``doc_id, n_tokens, n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (by counts of single tokens
    alone) and ``score``. A null text counts as empty: an end alone. Every
    text has a finite score, also if nothing was there to learn from.
    """
    coded = stored(spark, blocks(docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))))
    states = baum_welch(coded)
    words = coded.agg(F.sum(F.octet_length("word")) / 8).first()[0] or 0
    shards = int(words // SHARD_WORDS) + 1
    counts = stored(spark, training_counts(coded, shards))
    cells = (counts.filter("classes is not null").select(F.posexplode("classes").alias("cell", "n"))
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas().sort_values("cell")["n"].to_numpy())
    of_class, distinct = (cells if len(cells) else np.zeros(2 * SYMBOLS)).reshape(2, SYMBOLS)
    all_tokens, all_words = int(of_class.sum()), int(distinct.sum())

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        length, token = np.frombuffer(row["length"], np.int32).astype(int), np.frombuffer(row["token"], np.int32)
        word = np.frombuffer(row["word"], np.uint64)
        symbol, c = (word >> np.uint64(51)).astype(int), np.empty(len(word), np.int64)
        dealt = right.select(["shard", "n"]).sort_by("shard").column("n").to_pylist()
        c[np.argsort(word % np.uint64(shards), kind="stable")] = np.frombuffer(b"".join(dealt), np.int64)
        base = np.log10((c + ADDED) / (all_tokens + ADDED * (all_words + 1)))
        in_class = np.log10((c + ADDED) / (of_class[symbol] + ADDED * (distinct[symbol] + 1)))
        in_class[word == END] = 0  # the only token of its class
        first = np.cumsum(length) - length
        sums = [np.add.reduceat(x[token], first) for x in ((c > 0).astype(np.int64), base, in_class)]
        return pa.table({"doc_id": pa.array(row["doc_id"], pa.int64()), "n_tokens": length, "n_known": sums[0],
                         "train_tokens": np.full(len(length), all_tokens), "base_score": sums[1],
                         "score": sums[2] + log_likelihood(states, symbol[token], length)})

    return (coded.select("block", "doc_id", "length", "token", "word").groupBy("block")
            .cogroup(counts.select("block", "shard", "n").groupBy("block"))
            .applyInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
