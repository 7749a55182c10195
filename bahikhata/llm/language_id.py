"""Languages of texts by one character model per language."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .letter_models import KneserNey, count_grams, text_sums
from .words import slices

#: Share of a language's own training texts that its rejection limit turns away.
REJECTED = 0.005
#: Documents of a language that its model learns from, about.
SAMPLE = 5_000
#: Letters that settle a text as well as a long one does; evidence of neighbouring letters is not independent.
EVIDENCE = 50


def sampled(docs: DataFrame, size: int) -> DataFrame:
    """``label, text`` of about ``size`` documents of each label, picked by a hash of their id; all where there are fewer."""
    # One row per language, so that no text is shuffled.
    share = docs.groupBy("label").agg((F.lit(size) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    return docs.join(F.broadcast(share), "label").filter(place < F.col("share")).select("label", "text")


def language_models(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], list[KneserNey]]:
    """Languages of ``docs`` (``doc_id, label, text``) by name, and a model of each."""
    labelled = docs.filter("label is not null and text is not null")
    rows = count_grams(sampled(labelled, sample)).toPandas()
    models = {name: KneserNey(own["gram"].to_numpy().view(np.uint64), own["n"].to_numpy()) for name, own in rows.groupby("label")}
    return list(models), list(models.values())


def identify(spark: SparkSession, docs: DataFrame, training: Column, sample: int = SAMPLE) -> DataFrame:
    """Language of every text, learnt from the ``lang`` of rows where ``training`` holds.

    Each language's model of letters, in whatever script, is fitted on about
    ``sample`` of its documents; the one with the lowest cross-entropy wins. Returns per
    row ``doc_id, lang_pred, score`` (its probability, 0 to 1), ``entropy``
    (nats per character) and ``accepted``: false if the entropy is above nearly all
    training texts that got this language, so the text is likely in none of
    them. A text without letters, or null, is ``und`` with score 0; so are all
    if nothing could be learnt. Of equal languages the first by name wins.
    """
    names, models = language_models(docs.filter(training).select("doc_id", F.col("lang").alias("label"), "text"), sample)
    shared = spark.sparkContext.broadcast(models)  # grams of the sample

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total, n = text_sums(batch.column("text"), shared.value)
            none = ~np.asarray(batch.column("letters")) | (not names)
            mean = total / np.maximum(n, 1)[:, None] if names else np.zeros((len(n), 1))
            best = mean.argmax(1)
            odds = np.exp((mean - mean.max(1, keepdims=True)) * np.minimum(n, EVIDENCE)[:, None])
            found = pa.array([*names, "und"]).take(pa.array(np.where(none, len(names), best)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("known"), found, pa.array(np.where(none, 0, 1 / odds.sum(1))),
                 pa.array(-mean.max(1), mask=none)], ["doc_id", "known", "lang_pred", "score", "entropy"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    known = F.coalesce(training & F.col("lang").isNotNull(), F.lit(False))
    rows = stored(spark, docs.select("doc_id", "text", letters.alias("letters"), known.alias("known"))
                  .mapInArrow(score, "doc_id long, known boolean, lang_pred string, score double, entropy double"))
    # One row per learnt language.
    limits = (rows.filter("known").groupBy("lang_pred")
              .agg(F.percentile_approx("entropy", 1 - REJECTED, 10000).alias("limit")))
    return rows.join(F.broadcast(limits), "lang_pred", "left").select(
        "doc_id", "lang_pred", "score", "entropy",
        F.coalesce(F.col("entropy") <= F.col("limit"), F.lit(False)).alias("accepted"))
