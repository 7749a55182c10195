"""Quality of texts by how well a model of trusted text predicts them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .characters import GRAMS, WRITING, count_grams, modified_kneser_ney, text_sums
from ..session import stored
from .word_pairs import text_costs
from .words import slices

#: Share of trusted texts of a language that lie below its limit, and bytes of average text that short texts get added.
TRUSTED, PRIOR = 0.995, 100

#: Words of average text that short texts get added.
WORD_PRIOR = 20


def gram_costs(spark: SparkSession, docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Minus log probability, in trusted text (``text``), of every gram that ``docs`` have."""
    counts = stored(spark, count_grams(trusted.withColumn("label", F.lit("")), WRITING).select("gram", "n"))
    asked = stored(spark, count_grams(docs.select(F.lit("").alias("label"), "text"), WRITING).select("gram"))
    costs = np.zeros((GRAMS, 1), np.float32)
    if counts.isEmpty():
        return costs
    rows = modified_kneser_ney(counts, asked).toArrow()  # at most 2**20 rows
    costs[np.asarray(rows["gram"]), 0] = -np.log(np.asarray(rows["p"]))
    return costs


def within_limit(spark: SparkSession, rows: DataFrame, good: Column, cost: str, size: str, prior: int, prefix: str = "") -> DataFrame:
    """``rows`` with ``perplexity``, ``limit`` and ``within`` (names begin with ``prefix``), from a cost and a size.

    A language's limit is a high quantile of the perplexity of its ``good``
    rows; a language without any, or a null one, takes the limit of all.
    """
    known = rows.filter(good & (F.col(size) > 0))
    mean = known.agg(F.sum(cost) / F.sum(size)).first()[0] or 0.0
    perplexity = F.when(F.col(size) > 0, F.exp((F.col(cost) + prior * mean) / (F.col(size) + prior)))
    limits = (known.withColumn("perplexity", perplexity).rollup("lang")
              .agg(F.percentile_approx("perplexity", TRUSTED, 10000).alias("limit"), F.grouping("lang").alias("all"))).collect()
    everywhere = next((r.limit for r in limits if r["all"]), None)
    own = {r.lang: r.limit for r in limits if not r["all"] and r.lang is not None}
    by_lang = spark.createDataFrame(list(own.items()), "lang string, own double")
    limit = F.coalesce("own", F.lit(everywhere).cast("double"))
    return (rows.withColumn(f"{prefix}perplexity", perplexity).join(F.broadcast(by_lang), "lang", "left")
            .withColumn(f"{prefix}limit", limit).drop("own")
            .withColumn(f"{prefix}within", F.coalesce(F.col(f"{prefix}perplexity") <= F.coalesce(f"{prefix}limit", F.lit(float("inf"))),
                                                      F.lit(False))))


def unseen_word_costs(spark: SparkSession, docs: DataFrame, trusted: DataFrame) -> DataFrame | None:
    """``text_costs`` of ``docs`` (``key, text, half``) in models of the trusted texts (``text, half``) of the other half."""
    found = [text_costs(spark, docs.filter(F.col("half") == own), trusted.filter(F.col("half") != own)) for own in (0, 1)]
    found = [costs for costs in found if costs is not None]
    return reduce(DataFrame.union, found) if found else None


def judge(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexity of every text under trusted text, and whether it is good enough for its language.

    Spelling and words judge a text, and it has to be within the limits of
    both. All documents that ``labels`` calls good (``quality`` 1) count in the
    models and in the limits. The model of spelling and signs is fitted on all of
    them. Words and pairs of words have two models, one for each half of the
    good documents by id; a text is judged by the model of the half it is not
    in, so that no text is measured by a model that has read it. Returns per row
    ``doc_id, lang, perplexity`` (per byte), ``limit, word_perplexity`` (per
    word), ``word_limit`` and ``kept``; short texts are drawn towards the
    average. An empty or null text has no perplexity and is not kept. Without
    good documents there are no limits and every other text is kept; without
    any in the other half, spelling alone decides.
    """
    good = labels.filter("quality = 1").select("doc_id").distinct()
    docs = docs.select("doc_id", "lang", "text", F.xxhash64("doc_id", "text").alias("key"), F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"))
    trusted = stored(spark, docs.select("doc_id", "text", "half").join(good, "doc_id", "left_semi").select("text", "half"))
    shared = spark.sparkContext.broadcast(gram_costs(spark, docs, trusted))

    def cost(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total, n = text_sums(batch.column("text"), WRITING, shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), batch.column("key"),
                                              pa.array(total[:, 0]), pa.array(n)], ["doc_id", "lang", "key", "cost", "n"])

    rows = docs.select("doc_id", "lang", "text", "key").mapInArrow(cost, "doc_id long, lang string, key long, cost double, n long")
    rows = rows.join(good.withColumn("good", F.lit(True)), "doc_id", "left")
    words = unseen_word_costs(spark, docs, trusted)
    if words is None:
        rows = rows.withColumns({"word_cost": F.lit(None).cast("double"), "words": F.lit(None).cast("double")})
    else:
        rows = rows.join(words, "key", "left")
    rows = stored(spark, rows)
    judged = within_limit(spark, rows, F.col("good"), "cost", "n", PRIOR)
    judged = within_limit(spark, judged, F.col("good") & (F.col("n") > 0), "word_cost", "words", WORD_PRIOR, "word_")
    return judged.select("doc_id", "lang", "perplexity", "limit", F.when(F.col("n") > 0, F.col("word_perplexity")).alias("word_perplexity"),
                         "word_limit", (F.col("within") & (F.col("word_within") | F.col("words").isNull())).alias("kept"))
