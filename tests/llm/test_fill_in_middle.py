"""Rearranged texts against a plain version, and their way back."""

import hashlib
import random
import re

import numpy as np
import pytest

from pyspark.sql import functions as F

from bahikhata.llm import fill_in_middle
from bahikhata.session import ship_package

TEXTS = [None, "", "\n", "one line", "a\nb\n", "a\n\n\nb", "é漢\U0001F600\nx\r\ny", "holds <S> a marker\nb", "<\nS>\n<P\n>", "\n" * 50,
         "long é\n" * 20000]


def plain(doc, text, unit, percent, share):
    text = text or ""
    pieces = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(pieces)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(pieces[:low]), "".join(pieces[low:high]), "".join(pieces[high:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    if h[3] % 100 < share:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit, percent, share", [("line", 100, 50), ("character", 70, 20)])
def test_rearranged_equals_a_plain_version(spark, unit, percent, share):
    ship_package(spark)
    draw = random.Random(3)
    texts = TEXTS + ["".join(draw.choices("ab\n\n é漢<>SPM", k=draw.randrange(60))) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id\nat all", "x"), (5, TEXTS[5], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = fill_in_middle.rearranged(docs, unit, percent, share)
    got = got.withColumn("text", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    own = dict((doc, text) for doc, text, _ in rows)
    for r in got:
        assert tuple(r)[1:6] == plain(r.doc_id, own[r.doc_id], unit, percent, share)
        assert r.text == (own[r.doc_id] or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.rearranged(docs.limit(0)).count() == 0


def test_code_points_and_bytes():
    text = "aé漢b\U0001F600\U0001F600c"
    points = fill_in_middle.CodePoints(np.frombuffer(text.encode(), np.uint8))
    ends = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert points.to_bytes(np.arange(len(text) + 1)).tolist() == ends.tolist()
    assert points.of_bytes(ends).tolist() == list(range(len(text) + 1))
