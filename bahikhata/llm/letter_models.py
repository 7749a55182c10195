"""Kneser-Ney models of letters in any script, in sorted arrays of grams.

A letter is a symbol of 16 bits, so four of them, a gram, fill one 64-bit number.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import slices, utf8

BITS, ORDER = np.uint64(16), 4

#: No letter has a code point from here on.
LETTERS_END = 0x40000


@cache
def symbol_table() -> np.ndarray:
    """Symbol of every code point: its small letter, or 0 for all that is neither a letter nor a mark of one."""
    table = np.zeros(LETTERS_END + 1, np.uint64)
    for code in range(LETTERS_END):
        letter = chr(code)
        if unicodedata.category(letter)[0] in "LM":
            table[code] = ord(letter.lower()[0]) % 0xFFFF + 1
    return table


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, and the offset of each text in them; null counts as empty."""
    data, offsets = utf8(texts)
    start = np.flatnonzero(data & 0xC0 != 0x80)
    code = data[start].astype(np.int64)
    wide = np.flatnonzero(code >= 0xC0)
    size = np.minimum(np.diff(np.append(start, len(data)))[wide], 4)
    value = code[wide] & (0x7F >> size)
    for i in range(1, 4):
        more = size > i
        value[more] = value[more] << 6 | data[start[wide[more]] + i] & 0x3F
    code[wide] = value
    return code, np.searchsorted(start, offsets)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The gram that ends at every character of every text, and each text's offset; a text begins after three zeros."""
    code, offsets = code_points(texts)
    own = symbol_table()[np.minimum(code, LETTERS_END)]
    out = own.copy()
    place = np.arange(len(own)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, ORDER):
        out[back:] |= np.where(place[back:] >= back, own[:-back], np.uint64(0)) << BITS * np.uint64(back)
    return out, offsets


def count_grams(docs: DataFrame) -> DataFrame:
    """``label, gram, n``: how often each gram occurs in the texts of a label (``docs``: ``label, text``)."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            gram, offsets = grams(batch.column("text"))
            label = batch.column("label").dictionary_encode()
            each = np.repeat(np.asarray(label.indices), np.diff(offsets))
            for i, name in enumerate(label.dictionary.to_pylist()):
                own, n = np.unique(gram[each == i], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(own), pa.string()), pa.array(own.view(np.int64)), pa.array(n)],
                                                 ["label", "gram", "n"])

    counted = docs.select("label", "text").mapInArrow(count, "label string, gram long, n long")
    return counted.groupBy("label", "gram").agg(F.sum("n").alias("n"))


class KneserNey:
    """Interpolated Kneser-Ney model: a gram's probability by binary search in sorted arrays, order by order."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int = ORDER):
        by = np.argsort(keys)
        self.keys, counts = keys[by], counts[by]
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        self.histories, starts = np.unique(self.keys >> BITS, return_index=True)
        total = np.add.reduceat(counts, starts)
        self.back_off = discount * np.diff(np.append(starts, len(counts))) / total
        self.kept = (counts - discount) / total[np.searchsorted(self.histories, self.keys >> BITS)]
        self.suffix = (np.uint64(1) << BITS * np.uint64(order - 1)) - np.uint64(1)
        self.lower = KneserNey(*np.unique(self.keys & self.suffix, return_counts=True), order - 1) if order > 1 else None

    def probability(self, asked: np.ndarray) -> np.ndarray:
        below = self.lower.probability(asked & self.suffix) if self.lower else 2.0 ** -int(BITS)
        history = asked >> BITS
        at = np.minimum(np.searchsorted(self.histories, history), len(self.histories) - 1)
        share = np.where(self.histories[at] == history, self.back_off[at], 1.0)
        at = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
        return np.where(self.keys[at] == asked, self.kept[at], 0.0) + share * below


def text_sums(texts: pa.Array, models: list[KneserNey]) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each text in every model, and its number of characters."""
    gram, offsets = grams(texts)
    n = np.diff(offsets)
    out = np.zeros((len(n), len(models)))
    at, distinct = pd.factorize(gram)
    if len(distinct):
        for i, model in enumerate(models):
            out[n > 0, i] = np.add.reduceat(np.log(model.probability(distinct))[at], offsets[:-1][n > 0])
    return out, n
