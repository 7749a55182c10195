"""Search for benchmark items inside documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import shingles, slices, split

SHINGLE, CONTAINMENT, HASHES = 5, 0.8, 48
#: Text of benchmark items that is searched for in one pass over the documents.
ITEM_BYTES = 32 << 20

FACTORS = np.random.default_rng(11).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Items:
    """Shingles of benchmark items and, by size class, their MinHash values in sorted order."""

    def __init__(self, ids: list, texts: list):
        words = split(pa.array(texts, pa.string()))
        grams, at = shingles(words, SHINGLE)
        ends = np.searchsorted(at, words.first)
        self.ids, self.grams = ids, [np.unique(grams[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        sizes = np.array([len(g) for g in self.grams], int)
        self.classes = {}
        for power in np.unique(np.log2(sizes[sizes > 0]).astype(int)):
            members = np.flatnonzero((sizes >= 1 << power) & (sizes < 2 << power))
            least = np.array([[(self.grams[m] * f).min() for m in members] for f in FACTORS])
            order = np.argsort(least, 1)
            self.classes[1 << int(power)] = (np.take_along_axis(least, order, 1), members[order])

    def candidates(self, grams: np.ndarray, per_row: np.ndarray) -> np.ndarray:
        """Distinct (row, item) whose MinHash values meet in a window of the row's shingles.

        Items of ``size`` to ``2 * size - 1`` shingles are sought in windows of
        three blocks of ``size``; wherever an item lies, one such window has it whole.
        """
        first = np.cumsum(per_row) - per_row
        found = [np.zeros((0, 2), np.int64)]
        for size, (least, members) in self.classes.items():
            blocks = -(-per_row // size)
            row = np.repeat(np.arange(len(per_row)), blocks)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            starts = first[row] + nth * size
            if not len(starts):
                continue
            same = [row[i:] == row[:len(row) - i] for i in (1, 2)]
            for f, values, who in zip(FACTORS, least, members):
                low = np.minimum.reduceat(grams * f, starts)
                window = low.copy()
                for i, alike in zip((1, 2), same):
                    np.minimum(window[:len(low) - i], low[i:], out=window[:len(low) - i], where=alike)
                left = np.searchsorted(values, window)
                hit = np.flatnonzero(values[np.minimum(left, len(values) - 1)] == window)
                while len(hit):
                    found.append(np.stack([row[hit], who[left[hit]]], 1))
                    left[hit] += 1  # items that share the value
                    hit = hit[(left[hit] < len(values))]
                    hit = hit[values[left[hit]] == window[hit]]
        return np.unique(np.concatenate(found), axis=0)


def with_items(docs: DataFrame, items: Items, threshold: float = CONTAINMENT) -> DataFrame:
    """``row`` (the document as a struct) and ``found``: items of which it has ``threshold`` of the shingles."""
    found_type = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split(batch.column("text"))
            grams, _ = shingles(words, SHINGLE)
            per_row = np.maximum(words.per_row - SHINGLE + 1, 0)
            ends = np.concatenate([[0], np.cumsum(per_row)])
            found: list[list] = [[] for _ in range(batch.num_rows)]
            for row, item in items.candidates(grams, per_row):
                share = float(np.isin(items.grams[item], grams[ends[row]:ends[row + 1]]).mean())
                if share >= threshold:
                    found[row].append({"item_id": items.ids[item], "containment": share})
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, found_type)], ["row", "found"])

    schema = T.StructType([T.StructField("row", docs.schema),
                           T.StructField("found", T.ArrayType(T.StructType([
                               T.StructField("item_id", T.LongType()), T.StructField("containment", T.DoubleType())])))])
    return docs.select(F.struct("*").alias("row"), "text").mapInArrow(search, schema)


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of about ``ITEM_BYTES`` of text, each small enough for every task."""
    items = items.select("item_id", "text").filter("text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = total // ITEM_BYTES + 1
    for block in range(n):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()
        yield Items([r.item_id for r in rows], [r.text for r in rows])


def contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, containment``: benchmark items inside documents.

    Items are partitioned by size, and for each class the documents are cut
    into overlapping windows of fitting length, since a short item inside a
    whole long document would leave no trace in its MinHash values. What these
    propose counts if the document has at least 0.8 of the item's distinct
    five-word shingles. An item or text of under five words has no shingles
    and matches nothing, nor does a null. Repeated rows give repeated results.
    The benchmark is a query set: it is searched block by block.
    """
    out = None
    for items in item_blocks(benchmark):
        found = (with_items(docs.select("doc_id", "text"), items)
                 .select("row.doc_id", F.explode("found").alias("item")).select("doc_id", "item.*"))
        out = found if out is None else out.union(found)
    return out


def decontaminate(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns as they are, that hold no benchmark item."""
    for items in item_blocks(benchmark):
        docs = with_items(docs, items).filter(F.size("found") == 0).select("row.*")
    return docs
