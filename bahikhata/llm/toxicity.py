"""Severity of toxic language by cumulative-link ordinal regression."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .labels import SAMPLE, labelled_sample
from .words import hashes, slices, split

#: Standard errors by which a word's share in toxic texts must exceed that in others, and texts that it must be in.
SIGNIFICANCE, TEXTS = 4.0, 5


class Severity(NamedTuple):
    """Words (sorted hashes), their weights and the ordered thresholds between grades."""
    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, total: np.ndarray) -> np.ndarray:
        """Probability that a text's grade exceeds each threshold, from the sum of its words' weights."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - total[:, None], -50, 50)))


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each distinct word of each text."""
    words = split(texts)
    row = np.repeat(np.arange(len(texts)), words.per_row)
    word = hashes(words)
    order = np.lexsort((word, row))
    row, word = row[order], word[order]
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (row[1:] != row[:-1])
    return word[new], row[new]


def telling_words(word: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that toxic texts have clearly more often, and their occurrences as (index of the word, text)."""
    names, at, n = np.unique(word, return_inverse=True, return_counts=True)
    bad = np.bincount(at, toxic[row], len(names))
    share = toxic.mean() if len(toxic) else 0.0
    telling = (n >= TEXTS) & (bad - n * share > SIGNIFICANCE * np.sqrt(n * share * (1 - share) + 1e-9))
    own = telling[at]
    return names[telling], (np.cumsum(telling) - 1)[at[own]], row[own]


def grades(texts: int, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """0 for clean texts; toxic ones get 1, 2 or 3 by how many telling words they have against the others."""
    n = np.bincount(row, minlength=texts)
    steps = np.quantile(n[toxic > 0], [1 / 3, 2 / 3]) if toxic.any() else [0, 0]
    return np.where(toxic > 0, 1 + np.searchsorted(steps, n), 0)


def fit(texts: int, at: np.ndarray, row: np.ndarray, grade: np.ndarray, words: np.ndarray,
        rounds: int = 400, ridge: float = 1e-5) -> Severity:
    """Maximum likelihood by Adam: one weight per word, shared by all thresholds."""
    n, levels = len(words), int(grade.max(initial=0))
    if not levels:
        return Severity(words[:0], np.zeros(0), np.array([50.0]))
    x = np.concatenate([np.zeros(n), np.arange(levels) + 1.0])
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, rounds + 1):
        total = np.bincount(row, x[at], texts)
        below = 1 / (1 + np.exp(np.clip(total[:, None] - x[n:], -50, 50)))  # P(grade <= j)
        below = np.column_stack([np.zeros(texts), below, np.ones(texts)])
        slope = below * (1 - below)
        each = np.arange(texts)
        p = np.maximum(below[each, grade + 1] - below[each, grade], 1e-12)
        up, down = slope[each, grade + 1] / p, slope[each, grade] / p
        to_threshold = np.bincount(grade + 1, -up, levels + 2) + np.bincount(grade, down, levels + 2)
        g = np.concatenate([np.bincount(at, (up - down)[row], n), to_threshold[1:-1]]) / texts
        g[:n] += ridge * x[:n]
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        x -= 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        x[n:] = np.maximum.accumulate(x[n:])
    return Severity(words, x[:n], x[n:])


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Severity:
    """Fits the regression on up to ``sample`` labelled documents (``toxic`` 0 or 1, graded by their telling words)."""
    def words_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            word, row = distinct_words(batch.column("text"))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.ListArray.from_arrays(pa.array(ends), pa.array(word.view(np.int64)))], ["label", "words"])

    rows = (labelled_sample(docs, labels, "toxic", sample).select(F.col("label").cast("long"), "text")
            .mapInArrow(words_of, "label long, words array<long>").toArrow().combine_chunks())
    toxic = np.asarray(rows["label"]).astype(float)
    lists = [np.asarray(chunk.values if len(chunk) else []) for chunk in rows["words"].chunks]
    word = np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64).view(np.uint64)
    length = np.asarray(pc.list_value_length(rows["words"])).astype(int)
    names, at, row = telling_words(word, np.repeat(np.arange(len(toxic)), length), toxic)
    return fit(len(toxic), at, row, grades(len(toxic), row, toxic), names)


def with_severity(docs: DataFrame, model: Severity) -> DataFrame:
    """``row`` (the document as a struct), ``severity`` (expected grade) and ``toxic`` (probability of any grade above 0).

    Works on whole texts; a null or empty text has no words and gets the base
    rate. Repeated rows get equal figures.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total = np.zeros(batch.num_rows)
            if len(model.words):
                word, row = distinct_words(batch.column("text"))
                at = np.minimum(np.searchsorted(model.words, word), len(model.words) - 1)
                hit = model.words[at] == word
                total = np.bincount(row[hit], model.weights[at[hit]], batch.num_rows)
            above = model.above(total)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(above.sum(1)), pa.array(above[:, 0])],
                                             ["row", "severity", "toxic"])

    schema = T.StructType([T.StructField("row", docs.schema), T.StructField("severity", T.DoubleType()),
                           T.StructField("toxic", T.DoubleType())])
    return docs.select(F.struct("*").alias("row"), "text").mapInArrow(score, schema)


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents, all columns as they are, that are more likely clean than toxic."""
    return with_severity(docs, learn(docs, labels)).filter(F.col("toxic") < limit).select("row.*")
