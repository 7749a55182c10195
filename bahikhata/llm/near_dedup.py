"""Near duplicates by weighted Jaccard similarity of word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graphs import components
from ..session import stored
from .words import ODD, Words, hashes, mixed, shingles, slices, split

SHINGLE, SIMILARITY = 5, 0.8
#: Two texts at the least similarity share one or more of 32 bands of 6 values with a probability of 0.9999.
BANDS, ROWS = 32, 6
#: Values of the longer signatures of texts that a group's middle text does not settle, and how many of these stand in a block.
LONG, BLOCK = 1024, 64


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from 64-bit hashes."""
    return ((x >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def signatures(gram: np.ndarray, row: np.ndarray, n: np.ndarray, rows: int, size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash values of multisets: element ``gram[i]`` occurs ``n[i]`` times in multiset ``row[i]``.

    Weights are cut at the powers of two. Each element has a Poisson process
    per level, whose rate is the width of the level, so an element that occurs
    n times takes part in about log2(n) processes. A point has a height in its
    level and counts if the weight reaches it; it falls on one of ``size``
    places, and each place keeps its earliest point. Two multisets agree at a
    place with the probability of their weighted Jaccard similarity. Points
    are made up to a time that rises for the multisets with places to fill.
    """
    out = np.full(rows * size, np.inf)
    levels = np.ceil(np.log2(n)).astype(int) + 1
    element = np.repeat(np.arange(len(gram)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    width = np.where(level > 0, 2.0 ** (level - 1), 1.0)
    seed = mixed(gram[element] + ODD * level.astype(np.uint64))
    row, weight = row[element], n[element]
    time, until = np.zeros(len(seed)), size * np.log(size) * 0.8 / np.maximum(np.bincount(row, weight, rows), 1)
    active = np.arange(len(seed))
    while len(active):
        ahead = active
        while len(ahead):
            seed[ahead] = point = mixed(seed[ahead] + ODD)
            time[ahead] = now = time[ahead] - np.log(uniform(point)) / width[ahead]
            place = row[ahead] * size + (point & np.uint64(0xFFFFF)).view(np.int64) * size // 2**20
            inside = now <= until[row[ahead]]
            high = np.flatnonzero(level[ahead] > 0)
            if len(high):
                top = ahead[high]
                height = width[top] * (2 - uniform(mixed(point[high] ^ ODD)))
                now[high[np.floor(height) >= weight[top]]] = np.inf
            np.minimum.at(out, place, now)
            ahead = ahead[inside]
        lacking = (out.reshape(rows, size) > until[:, None]).any(1)
        active = active[lacking[row[active]]]
        until = until * 1.25
    return out.reshape(rows, size)


def multisets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (44-bit hash, text, occurrences)."""
    gram, _ = shingles(words, SHINGLE)
    row = np.repeat(np.arange(len(words.per_row), dtype=np.uint64), np.maximum(words.per_row - SHINGLE + 1, 0))
    both, n = np.unique(row << np.uint64(44) | gram >> np.uint64(20), return_counts=True)
    return both & np.uint64(2**44 - 1), (both >> np.uint64(44)).astype(int), n


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, text_key, bands, sketch``. Texts with equal shingles, or equal words if under five, share the key.

    The sketch has one byte of each signature value. A text without words has
    no key, one of under five words no bands and an empty sketch.
    """
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, rows = split(batch.column("text")), batch.num_rows
            gram, row, n = multisets(words)
            key = np.zeros(rows, np.uint64)
            np.add.at(key, row, mixed(gram ^ ODD) * n.astype(np.uint64))
            known, first = hashes(words), words.first
            for k in range(SHINGLE - 1):  # the words of short texts, one by one
                short = np.flatnonzero((words.per_row < SHINGLE) & (words.per_row > k))
                key[short] = mixed((key[short] + known[first[short] + k]) * ODD)
            long = np.flatnonzero(words.per_row >= SHINGLE)
            place = np.cumsum(words.per_row >= SHINGLE) - 1
            values = signatures(gram, place[row], n, len(long)).view(np.uint64).reshape(len(long), BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(long), BANDS))
            for i in range(ROWS):
                band = mixed(band * ODD + values[:, :, i])
            before = np.concatenate([[0], np.cumsum(words.per_row >= SHINGLE)])
            sketch = (mixed(values) & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(key.view(np.int64), mask=words.per_row == 0),
                 pa.ListArray.from_arrays(pa.array(before * BANDS, pa.int32()), pa.array(band.reshape(-1).view(np.int64))),
                 pa.Array.from_buffers(pa.binary(), rows, [
                     None, pa.py_buffer((before * BANDS * ROWS).astype(np.int32)), pa.py_buffer(sketch.tobytes())])],
                ["doc_id", "digest", "text_key", "bands", "sketch"])

    return docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").mapInArrow(
        sign, "doc_id long, digest long, text_key long, bands array<long>, sketch binary")


def similarities(a: Words, b: Words) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each text of ``a`` and the text of ``b`` in the same row."""
    (x, row, n), (y, other, m) = multisets(a), multisets(b)
    shift, rows = np.uint64(44), len(a.per_row)
    _, i, j = np.intersect1d(row.astype(np.uint64) << shift | x, other.astype(np.uint64) << shift | y,
                             assume_unique=True, return_indices=True)
    both = np.bincount(row[i], np.minimum(n[i], m[j]), rows)
    return both / np.maximum(1, np.bincount(row, n, rows) + np.bincount(other, m, rows) - both)


def least_agreement(size: int, least: float) -> float:
    """Four standard deviations below the number of ``size`` values in which texts with the similarity ``least`` agree."""
    return size * least - 4 * np.sqrt(size * least * (1 - least))


def likely(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` whose sketches agree about as often as those of texts with that similarity.

    The bound lies four standard deviations below the mean, so one in 30,000
    pairs at the least similarity is lost, and far fewer above it.
    """
    size = BANDS * ROWS
    bound = least_agreement(size, least)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(side).to_pylist()), np.uint8).reshape(-1, size)
                    for side in ("sketch_a", "sketch_b"))
            yield batch.select(["a", "b", "class_a", "class_b"]).filter(pa.array((a == b).sum(1) >= bound))

    sketches = texts.select("text_key", "sketch")
    both = pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
    return both.select("a", "b", "class_a", "class_b", "sketch_a", "sketch_b").mapInArrow(
        compare, "a long, b long, class_a long, class_b long")


def similar(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``class_a, class_b`` of the ``pairs`` (``a, b`` and these) whose ``texts`` (``text_key, text``) have that similarity."""
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            good = similarities(split(batch.column("text_a")), split(batch.column("text_b"))) >= least
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(good)) for c in batch.columns[:2]], ["class_a", "class_b"])

    texts = texts.select("text_key", "text")
    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("class_a", "class_b", "text_a", "text_b"))
    return both.mapInArrow(verify, "class_a long, class_b long")


def hub_pairs(members: DataFrame) -> DataFrame:
    """``key, other, class, other_class``: every text of a bucket with the one of most ``mates`` there, if their classes differ."""
    hub = members.groupBy("bucket").agg(F.max(F.struct("mates", "key", "class")).alias("hub"))
    return (members.join(hub, "bucket").filter(F.col("class") != F.col("hub.class"))
            .select("key", F.col("hub.key").alias("other"), "class", F.col("hub.class").alias("other_class")))


def long_signatures(texts: DataFrame) -> DataFrame:
    """``key, long``: one byte of each of ``LONG`` signature values of the ``texts`` (``key, text``)."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = signatures(*multisets(split(batch.column("text"))), batch.num_rows, LONG).view(np.uint64)
            short = (mixed(values) & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([row.tobytes() for row in short], pa.binary())], ["key", "long"])

    return texts.select("key", "text").mapInArrow(sign, "key long, long binary")


def remaining_pairs(spark: SparkSession, members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``key, other, class, other_class``: all texts of different classes that share a bucket and agree about as often as similar ones.

    The texts of a bucket are dealt into blocks, those outside its largest class
    apart from the others, and blocks are compared with each other. So a large
    bucket is many small tasks, and only likely pairs become rows.
    """
    main = members.groupBy("bucket", "class").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("size")).filter("size > main.n")
    mixed_up = stored(spark, members.join(main, "bucket").select(
        "bucket", "key", "class", (F.col("class") != F.col("main.class")).alias("outer"),
        F.pmod(F.xxhash64("key"), F.ceil(F.col("size") / BLOCK)).alias("part")))
    known = stored(spark, long_signatures(texts.withColumnRenamed("text_key", "key").join(mixed_up.select("key").distinct(), "key")))
    blocks = mixed_up.join(known, "key").repartition("bucket").groupBy("bucket", "outer", "part").agg(
        F.collect_list("key").alias("key"), F.collect_list("class").alias("class"), F.collect_list("long").alias("long"))
    one = blocks.filter("outer").select("bucket", F.col("part").alias("one_part"), *[F.col(c).alias(f"one_{c}") for c in ("key", "class", "long")])
    bound = least_agreement(LONG, least)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                key, name, own, keys, names, others = (batch.column(c)[row].values for c in range(6))
                own, others = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, LONG) for x in (own, others))
                differ = np.asarray(name)[:, None] != np.asarray(names)
                i, j = np.nonzero(differ)
                near = np.concatenate([(own[k] == others[differ[k]]).sum(1) for k in range(len(own))]) >= bound
                i, j = pa.array(i[near]), pa.array(j[near])
                yield pa.RecordBatch.from_arrays([key.take(i), keys.take(j), name.take(i), names.take(j)], ["key", "other", "class", "other_class"])

    return one.join(blocks, "bucket").filter("not outer or part >= one_part").select(
        "one_key", "one_class", "one_long", "key", "class", "long").mapInArrow(compare, "key long, other long, class long, other_class long")


def text_classes(spark: SparkSession, docs: DataFrame, rows: DataFrame, least: float) -> DataFrame:
    """``text_key, class``: classes of the texts that are similar to another one, by chains of verified pairs."""
    texts = rows.filter("text_key is not null").groupBy("text_key").agg(
        F.min(F.struct("doc_id", "digest")).alias("row"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    entries = texts.select(F.explode("bands").alias("bucket"), F.col("text_key").alias("key"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = entries.join(shared, "bucket")
    names = stored(spark, members.groupBy("key").agg(F.sum("n").alias("mates")).withColumn("class", F.col("key")))
    own = names.select(F.col("key").alias("text_key")).join(texts.select("text_key", "row", "sketch"), "text_key")
    same = F.col("doc_id").eqNullSafe(F.col("row.doc_id")) & (F.col("digest") == F.col("row.digest"))
    texts = stored(spark, docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").join(own, same).groupBy("text_key").agg(
        F.first("text").alias("text"), F.first("sketch").alias("sketch")))
    entries = stored(spark, members.select("bucket", "key"))
    for first in (True, False):
        members = stored(spark, entries.join(names, "key"))
        met = hub_pairs(members) if first else remaining_pairs(spark, members, texts, least)
        pairs = (met.groupBy(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b"))
                 .agg(F.first("class").alias("class_a"), F.first("other_class").alias("class_b")))
        pairs = likely(pairs, texts, least) if first else pairs
        joined = components(spark, similar(pairs, texts, least).toDF("a", "b")).toDF("class", "joined")
        names = stored(spark, names.join(joined, "class", "left")
                       .select("key", "mates", F.coalesce("joined", "class").alias("class")))
    return names.select(F.col("key").alias("text_key"), "class")


def row_classes(spark: SparkSession, docs: DataFrame, least: float) -> DataFrame:
    """``doc_id, digest`` (of the text) and ``class`` of every row; null without words."""
    rows = stored(spark, signed(docs))
    classes = text_classes(spark, docs, rows, least)
    return stored(spark, rows.select("doc_id", "text_key", "digest").join(classes, "text_key", "left").select(
        "doc_id", "digest", F.coalesce("class", "text_key").alias("class")))


def near_duplicates(spark: SparkSession, docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, class_size``: documents in classes of near duplicates, one row per input row.

    Two texts are linked if the multisets of their five-word shingles have a
    weighted Jaccard similarity of ``least``; classes are what links connect,
    and their id is the smallest ``doc_id``. BagMinHash values in bands
    propose pairs, their signatures rule out most that are far below ``least``,
    and the shingles of both texts decide. Copies count as one text
    throughout. Every text is compared with the one in each of its buckets
    that shares most buckets with others: a group of any size lies around such
    a text. Those that still share a bucket with another class are compared with
    all texts of other classes there, by longer signatures first, so that a text
    at the edge of a large group finds the ones that it is similar to.
    Texts of under five words match only equal ones; a null text, or one
    without words, is alone. Rows are told apart by id and text, so ids may
    repeat or be null; a class has a null id if all its ids are null.
    """
    known = row_classes(spark, docs, least)
    sizes = known.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return known.join(sizes, "class", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each class, the first by id (nulls last), and all columns as they are; rows equal to it in id and text stay too."""
    known = row_classes(spark, docs, SIMILARITY).filter("class is not null")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")
    keeper = known.groupBy("class").agg(F.min(row).alias("keeper"))
    gone = known.join(keeper, "class").filter(row != F.col("keeper")).select("doc_id", "digest").distinct()
    same = docs["doc_id"].eqNullSafe(gone["doc_id"]) & (F.xxhash64(docs["text"]) == gone["digest"])
    return docs.join(gone, same, "left_anti")
