"""Models of letters in any script, on made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bahikhata.llm import language_id, letter_models
from bahikhata.session import ship_package

#: First and last small letter of a script. The words of the tests are random runs of such letters.
SCRIPTS = {"el": "αω", "ru": "ая", "ar": "بي", "he": "את", "en": "az"}


def text(lang: str, seed: int, words: int = 12) -> str:
    draw, (first, last) = random.Random(f"{lang}{seed}"), map(ord, SCRIPTS[lang])
    return " ".join("".join(chr(draw.randint(first, last)) for _ in range(draw.randint(2, 8))) for _ in range(words))


def test_code_points_equal_python():
    texts = [None, "", "aé漢\U0001F600z", "ñ", "", "plain"]
    code, offsets = letter_models.code_points(pa.array(texts))
    assert [code[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [[ord(c) for c in t or ""] for t in texts]


def test_grams_stay_within_their_text_and_ignore_case():
    gram, offsets = letter_models.grams(pa.array(["ÉAB", "éab"]))
    assert gram[:3].tolist() == gram[3:].tolist() and gram[0] == ord("é") + 1 and offsets.tolist() == [0, 3, 6]


def test_probabilities_of_all_next_letters_sum_to_one():
    gram, _ = letter_models.grams(pa.array([text("ru", i) for i in range(20)]))
    model = letter_models.KneserNey(*np.unique(gram, return_counts=True))
    every = np.arange(1 << 16, dtype=np.uint64)
    for history in (gram[50], gram[700], np.uint64(12345)):
        assert model.probability(history << letter_models.BITS | every).sum() == pytest.approx(1)


def test_scripts_are_told_apart(spark):
    ship_package(spark)
    rows = [(5 * i + k, text(lang, i), lang) for i in range(40) for k, lang in enumerate(SCRIPTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.identify(spark, docs, F.col("doc_id") < 150).join(docs, "doc_id").filter("doc_id >= 150").collect()
    assert len(got) == 50 and all(r.lang_pred == r.lang for r in got)
    few = language_id.sampled(docs.withColumn("label", F.col("lang")), 10).groupBy("label").count().collect()
    assert len(few) == 5 and all(1 <= r["count"] < 30 for r in few)


def test_texts_of_an_unknown_script_are_not_accepted(spark):
    ship_package(spark)
    rows = [(i, text("en", i), "en") for i in range(60)] + [(100, text("el", 1), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.accepted for r in language_id.identify(spark, docs, F.col("doc_id") < 60).collect()}
    assert not got[100] and sum(got.values()) >= 58
    assert language_id.identify(spark, docs.limit(0), F.lit(True)).count() == 0
