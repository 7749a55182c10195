"""Kneser-Ney model of word pairs, sharded by gram at every step.

The log probability of a text is a sum over its words and pairs, so texts are
scored by joining their counted grams with a table of weights. A gram that the
model lacks has weight 0.

Texts have about as many different pairs as words, so their grams take several
times the room of the texts. Therefore the model is built, and texts are scored,
in a fixed number of parts one after the other, and grams travel as arrays: one
row holds those of many texts that belong to one shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Scratch, brief_shuffles
from .characters import discounts
from .words import NOT_SPACE, hashes, runs, slices, split

#: Stand before the first and after the last word of a text.
START, END = 1, 2

#: Least discount, so that every word leaves some probability to new pairs.
LEAST = 0.1

#: Parts of the model by first word, and of the texts by key (powers of two). More parts take less disk and more passes.
MODEL_PARTS, TEXT_PARTS = 4, 8

#: Grams of the model in one shard, about, and the least and most binary digits of a shard's number.
SHARD, BITS = 1 << 20, (5, 16)


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (white space divides them) with ``START`` and ``END``, and the row of each."""
    words = split(texts, NOT_SPACE)
    row = np.repeat(np.arange(len(texts)), words.per_row + 2)
    last = np.cumsum(words.per_row + 2) - 1
    out, inside = np.zeros(len(row), np.uint64), np.ones(len(row), bool)
    first = last - words.per_row - 1
    out[first], out[last] = START, END
    inside[first] = inside[last] = False
    out[inside] = hashes(words)
    return out, row


def count_pairs(texts: DataFrame, part: int = 0, parts: int = 1) -> DataFrame:
    """``before, word, n``: how often each word follows another in ``texts`` (``text``), for one part of the first words."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, row = sequences(batch.column("text"))
            at = np.flatnonzero((row[1:] == row[:-1]) & (words[:-1] % np.uint64(parts) == part))
            _, first, n = np.unique(runs(words, 2)[at], return_index=True, return_counts=True)
            first = at[first]
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)) for a in (words[first], words[first + 1], n)],
                                             ["before", "word", "n"])

    counted = texts.select("text").mapInArrow(count, "before long, word long, n long")
    return counted.groupBy("before", "word").agg(F.sum("n").alias("n"))


def planes(numbers: np.ndarray) -> bytes:
    """Bytes of 64-bit numbers, with the first byte of all before the second of all, so that alike ones compress."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def steps(gram: np.ndarray) -> bytes:
    """Ascending grams as the ``planes`` of their differences."""
    return planes(np.diff(gram, prepend=np.uint64(0)))


def by_shard(bits: int, gram: np.ndarray, codes: tuple = (), **columns: np.ndarray) -> pa.RecordBatch:
    """One row per shard (the first ``bits`` of a gram) with its grams and their other columns as bytes, made by ``codes`` if given."""
    shard = (gram >> np.uint64(64 - bits)).astype(np.uint16)
    by = np.argsort(shard, kind="stable")
    found, first = np.unique(shard[by], return_index=True)
    ends = np.append(first[1:], len(by))
    codes = codes or (np.ndarray.tobytes,) * (1 + len(columns))
    cut = [[code(a[i:j]) for i, j in zip(first, ends)] for code, a in zip(codes, (c[by] for c in (gram, *columns.values())))]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *(pa.array(c, pa.binary()) for c in cut)],
                                      ["shard", "gram", *columns])


def text_grams(docs: DataFrame, bits: int) -> DataFrame:
    """``shard, gram, key, n``: the words and pairs of every text (``docs``: ``key, text``), counted, as arrays."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, row = sequences(batch.column("text"))
            at = np.flatnonzero(row[1:] == row[:-1])
            gram, row = np.concatenate([words, runs(words, 2)[at]]), np.concatenate([row, row[at]])
            by = np.lexsort((gram, row))
            gram, row = gram[by], row[by]
            first = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])))
            n = np.diff(np.append(first, len(gram))).astype(np.int32)
            yield by_shard(bits, gram[first], key=np.asarray(batch.column("key"))[row[first]], n=n)

    return docs.select("key", "text").mapInArrow(count, "shard int, gram binary, key binary, n binary")


def model_grams(weights: DataFrame, bits: int) -> DataFrame:
    """``shard, gram, weight`` as arrays, from ``before, word, weight``; a single word has no ``before``."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(b.num_rows for b in held) >= SHARD):
                rows = pa.Table.from_batches(held)
                before, word = (np.asarray(rows[c].fill_null(0)).view(np.uint64) for c in ("before", "word"))
                pair = runs(np.column_stack([before, word]).ravel(), 2)[::2]
                gram = np.where(np.asarray(rows["before"].is_null()), word, pair)
                by = np.argsort(gram)
                yield by_shard(bits, gram[by], (steps, planes), weight=np.asarray(rows["weight"])[by])
                held = []

    return weights.select("before", "word", "weight").mapInArrow(pack, "shard int, gram binary, weight binary")


def build(spark: SparkSession, texts: DataFrame, model: Scratch) -> tuple[DataFrame, float, int] | None:
    """``model_grams`` of ``texts``, kept in ``model``, the log probability of an unknown word and the digits of a shard; None without texts."""
    counted = [Scratch(spark) for _ in range(MODEL_PARTS)]
    known = Scratch(spark)
    try:
        parts = [held.add(count_pairs(texts, i, MODEL_PARTS)) for i, held in enumerate(counted)]
        counts = reduce(DataFrame.union, parts)
        size = counts.count()
        if not size:
            return None
        taken = F.greatest(discounts(counts)(F.col("n")), F.lit(LEAST))
        followed = known.add(counts.groupBy("word").agg(F.count("*").alias("n")))
        lower = F.greatest(discounts(followed)(F.col("n")), F.lit(LEAST))
        r = followed.agg(F.sum("n").alias("total"), F.sum(lower).alias("freed"), F.count("*").alias("words")).first()
        unknown = r.freed / r.total / (r.words + 1)
        words = followed.select("word", ((F.col("n") - lower) / r.total + unknown).alias("p"))
        bits = min(max((size // SHARD).bit_length(), BITS[0]), BITS[1])
        below = F.col("share") * F.col("p")
        for i, part in enumerate(parts):
            histories = part.groupBy("before").agg(F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("share"))
            pairs = (part.join(histories, "before").join(words, "word")
                     .select("before", "word", F.log(((F.col("n") - taken) / F.col("total") + below) / below).alias("weight")))
            model.add(model_grams(pairs, bits))
            single = (words.filter(F.pmod("word", F.lit(MODEL_PARTS)) == i).join(histories.withColumnRenamed("before", "word"), "word", "full")
                      .select(F.lit(None).cast("long").alias("before"), "word",
                              (F.coalesce(F.log(F.col("p") / unknown), F.lit(0.0)) + F.coalesce(F.log("share"), F.lit(0.0))).alias("weight")))
            table = model.add(model_grams(single, bits))
            counted[i].delete()
        return table, math.log(unknown), bits
    finally:
        for held in (*counted, known):
            held.delete()


def gains(texts: pa.Table, model: pa.Table) -> pa.Table:
    """``key, gain, n, copies``: what the grams of one shard add to each text, their number, and that of ``START``."""
    def whole(rows: pa.Table, column: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows[column].to_pylist()), kind)

    gram = np.concatenate([np.zeros(0, np.uint64), *(np.cumsum(from_planes(g, np.uint64)) for g in model["gram"].to_pylist())])
    weight = np.concatenate([np.zeros(0), *(from_planes(w, np.float64) for w in model["weight"].to_pylist())])
    by = np.argsort(gram, kind="stable")
    gram, weight = np.append(gram[by], np.uint64(0)), np.append(weight[by], 0.0)
    asked, n = whole(texts, "gram", np.uint64), whole(texts, "n", np.int32)
    at = np.searchsorted(gram[:-1], asked)
    gain = np.where(gram[at] == asked, weight[at], 0.0) * n
    key, row = np.unique(whole(texts, "key", np.int64), return_inverse=True)
    sums = {"gain": gain, "n": n, "copies": n * (asked == START)}
    return pa.table({"key": key} | {name: np.bincount(row, each, len(key)).astype(float) for name, each in sums.items()})


def text_costs(spark: SparkSession, docs: DataFrame, texts: DataFrame) -> DataFrame | None:
    """``key, word_cost, words``: minus log probability of each text of ``docs`` (``key, text``) in a model of ``texts``.

    ``words`` counts the end of the text too. Rows of one key have to be equal; they give one row.
    """
    model, costs = Scratch(spark), Scratch(spark)
    try:
        with brief_shuffles(spark):
            built = build(spark, texts, model)
            if built is None:
                return None
            table, unknown, bits = built
            # A text of w words has w + 2 single grams and w + 1 pairs.
            size = (F.sum("n") - F.sum("copies")) / F.sum("copies") / 2
            cost = -F.sum("gain") / F.sum("copies") - size * unknown
            for part in range(TEXT_PARTS):
                asked = text_grams(docs.filter(F.pmod("key", F.lit(TEXT_PARTS)) == part), bits)
                found = asked.groupBy("shard").cogroup(table.groupBy("shard")).applyInArrow(gains, "key long, gain double, n double, copies double")
                scored = costs.add(found.groupBy("key").agg(cost.alias("word_cost"), size.alias("words")))
        return scored
    finally:
        model.delete()
