"""Character n-grams over 32 symbols, and Kneser-Ney models of them.

A gram is a number with five bits per symbol, so there are at most 2**20
grams of four symbols whatever the corpus: tables of them fit everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import slices, utf8

BITS, ORDER = 5, 4
GRAMS = 1 << BITS * ORDER

#: Symbols of writing: line end, a-z, capital, other white space, digit, punctuation of sentences, any other sign.
WRITING = np.full(256, 31, np.int32)
WRITING[10], WRITING[97:123], WRITING[65:91], WRITING[[9, 13, 32]], WRITING[48:58] = 0, np.arange(1, 27), 27, 28, 29
WRITING[[ord(c) for c in ".,;:?!'\"()-"]] = 30
WRITING[128:] = 1 + np.arange(128) % 26


def grams(texts: pa.Array, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gram that ends at every byte of every text, and each text's offset; a text begins after three zeros."""
    data, offsets = utf8(texts)
    own = symbols[data]
    out = own.copy()
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets)) if len(data) else own
    for back in range(1, ORDER):
        out[back:] |= np.where(place[back:] >= back, own[:-back], 0) << BITS * back
    return out, offsets


def count_grams(docs: DataFrame, symbols: np.ndarray) -> DataFrame:
    """``label, gram, n``: how often each gram occurs in the texts of a label (``docs``: ``label, text``)."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            codes, offsets = grams(batch.column("text"), symbols)
            label = batch.column("label").dictionary_encode()
            each = np.repeat(np.asarray(label.indices), np.diff(offsets))
            for i, name in enumerate(label.dictionary.to_pylist()):
                total[name] = total.get(name, 0) + np.bincount(codes[each == i], minlength=GRAMS)
        for name, n in total.items():
            gram = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram), pa.array(n[gram])],
                                             ["label", "gram", "n"])

    counted = docs.select("label", "text").mapInArrow(count, "label string, gram long, n long")
    return counted.groupBy("label", "gram").agg(F.sum("n").alias("n"))


def text_sums(texts: pa.Array, symbols: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the rows of ``table`` (by gram) over each text, and the number of grams."""
    codes, offsets = grams(texts, symbols)
    n = np.diff(offsets)
    out = np.zeros((len(n), table.shape[1]))
    if len(codes):
        out[n > 0] = np.add.reduceat(table[codes], offsets[:-1][n > 0], axis=0, dtype=np.float64)
    return out, n


def discounts(counts: DataFrame) -> Callable[[Column], Column]:
    """What modified Kneser-Ney smoothing takes from a count, by the counts of counts in ``counts`` (``n``)."""
    r = counts.agg(*[F.count(F.when(F.col("n") == i, 1)).alias(f"n{i}") for i in (1, 2, 3, 4)]).first()
    y = r.n1 / (r.n1 + 2 * r.n2) if r.n1 and r.n2 else 0.5
    cut = [max(0.0, min(i, i - (i + 1) * y * r[i] / r[i - 1])) if r[i - 1] and r[i] else y for i in (1, 2, 3)]
    return lambda n: F.when(n == 1, cut[0]).when(n == 2, cut[1]).otherwise(cut[2])


def modified_kneser_ney(counts: DataFrame, asked: DataFrame, order: int = ORDER) -> DataFrame:
    """``gram, p``: interpolated modified Kneser-Ney probabilities of the ``asked`` grams.

    ``counts`` (``gram, n``) and all that follows from it stay sharded: each
    order joins the grams with their counts, with the counts of their history
    and with the next lower order, whose counts are the distinct symbols
    before a gram.
    """
    history, suffix = F.shiftright("gram", BITS), F.col("gram").bitwiseAND((1 << BITS * (order - 1)) - 1)
    n = F.col("n")
    discount = discounts(counts)
    of_history = counts.groupBy(history.alias("history")).agg(F.sum("n").alias("total"), F.sum(discount(n)).alias("freed"))
    found = (asked.withColumn("history", history).withColumn("suffix", suffix)
             .join(counts, "gram", "left").join(of_history, "history", "left"))
    if order == 1:
        below = F.lit(2.0**-BITS)
    else:
        lower = modified_kneser_ney(counts.groupBy(suffix.alias("gram")).agg(F.count("*").alias("n")),
                                    asked.select(suffix.alias("gram")).distinct(), order - 1)
        found, below = found.join(lower.toDF("suffix", "below"), "suffix"), F.col("below")
    own = F.when(n.isNotNull(), (n - discount(n)) / F.col("total")).otherwise(0.0)
    return found.select("gram", (own + F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0)) * below).alias("p"))
