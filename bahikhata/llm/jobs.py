"""Jobs over a folder of tables: ``job(spark, folder) -> DataFrame``.

Each runs one operator of this package over the whole ``documents`` table and
keeps ids, places and figures of its result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from . import (centroids, decontamination, exact_dedup, fill_in_middle, hidden_markov, language_id, licenses, line_dedup,
               near_dedup, packing, personal_data, quality, toxicity)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(n: int) -> Column:
    """A document's share of a split into ``n``, by the CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % n


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each text stays, after a first load into a new digest index."""
    return exact_dedup.deduplicate(spark, table(spark, folder, "documents"), f"text_digests_{uuid.uuid4().hex}")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more sources share."""
    return line_dedup.remove_shared_lines(spark, table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    ship_package(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack(table(spark, folder, "documents"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels and the places of licence phrases in every document."""
    ship_package(spark)
    return licenses.find_licenses(spark, table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    ship_package(spark)
    return decontamination.contaminated(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of them is held out from learning."""
    ship_package(spark)
    docs = table(spark, folder, "documents")
    found = language_id.identify(spark, docs, id_remainder(5) != 0)
    return found.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "lang_pred", "score", "entropy", "accepted")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under trusted ones, and whether it is kept."""
    ship_package(spark)
    return quality.judge(spark, table(spark, folder, "documents"), table(spark, folder, "labels"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity grade of every document, and whether it counts as toxic."""
    ship_package(spark)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.with_severity(docs, toxicity.learn(docs, table(spark, folder, "labels")))
    return scored.select("row.doc_id", "severity", F.col("toxic").alias("probability"), (F.col("toxic") >= 0.5).alias("toxic"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    ship_package(spark)
    return near_dedup.near_duplicates(spark, table(spark, folder, "documents"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a hidden Markov model; a tenth of them is held out from training."""
    ship_package(spark)
    scored = hidden_markov.score_texts(spark, table(spark, folder, "documents"), id_remainder(10) != 0)
    return scored.select("doc_id", (id_remainder(10) == 0).alias("held_out"), *scored.columns[1:])


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: numbers by kind, a checksum of the four basic kinds, and all places."""
    ship_package(spark)
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    basic = personal_data.KINDS[:4]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    checked = F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256)
    return found.select("doc_id", *map(counted, basic), checked.alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with checksums of the new text and of the one restored from it."""
    ship_package(spark)
    rows = fill_in_middle.rearranged(table(spark, folder, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(text, 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all embeddings, with a checksum of each one's centroid."""
    ship_package(spark)
    rows = centroids.cluster(spark, table(spark, folder, "embeddings"))
    return rows.withColumn("centroid", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).withColumnRenamed(
        "centroid", "centroid_sha256")
