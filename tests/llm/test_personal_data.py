"""Spans of personal data against plain regular expressions. All of it is made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from bahikhata.llm import personal_data
from bahikhata.session import ship_package

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind, text):
    digits = re.sub(r"\D", "", text, flags=re.ASCII)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), i, m.end()) for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if right(kind, m[0])]
    return sorted(found)


def basic(text):
    return [s for s in personal_data.spans(text) if s[1] < len(PATTERNS)]


TEXTS = ["", "a@b.com@d.org", "a@b.c_x@d.org", "é漢a.b@c-d.example.org.", "1.2.3.4.5.6.7.8.9", "300.1.1.1.1.1.1", "0001.02.3.255x",
         "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 123-4567.", "+1 (555) 123-4567 ( +44 20 7946 0958", "+12", "+1 2",
         "@a.b", "x@@y.z", "x@y", "5" * 6000 + "." + "0" * 5000 + ".1.1", "İ a@b.cd", "١٢٣ 1.2.3.4"]


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_basic_kinds_equal_their_patterns(text):
    assert basic(text) == plain(text[:20000]) if "5" * 5000 not in text else basic(text) == []


def test_basic_kinds_equal_their_patterns_on_random_texts():
    draw = random.Random(1)
    pieces = ["@", ".", "+", "-", " ", "(", ")", "a", "B", "_", "%", "é", "\U0001F600", "\n", "4111 1111 1111 1111", "10.0.0.1", "a@b.c",
              "+49 30 123456", *"0123456789"]
    for _ in range(20000):
        text = "".join(draw.choices(pieces, k=draw.randrange(25)))
        assert basic(text) == plain(text), repr(text)


def test_cues_announce_other_kinds():
    def found(text):
        return [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.spans(text) if k >= 4]

    assert found("é IBAN: DE89 3704 0044 0532 0130 00, thanks") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert found("IBAN DE88 3704 0044 0532 0130 00") == []
    assert found("Account no. 1234-567890; accountant 1234567890") == [("account", "1234-567890")]
    assert found('token = "24be64439e3e49cf" password: correcthorsebattery') == [("secret", "24be64439e3e49cf")]
    assert found("see ftp://anna:pass1@host.example/x and https://host.example/a@b") == [("login", "ftp://anna:pass1@host.example")]


def test_rows_and_masks(spark):
    ship_package(spark)
    rows = [(1, "mail a@b.com or +1 555 123 4567", "x"), (1, "mail a@b.com or +1 555 123 4567", "x"), (2, None, None), (None, "", "y"),
            (3, "word " * 50000 + "10.0.0.1", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {1: [("email", 5, 12), ("phone", 16, 31)], 2: [], None: [], 3: [("ip", 250000, 250008)]}
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.filter("doc_id = 1").first().text == "mail [email] or [phone]"
    assert masked.filter("doc_id = 2").first().text is None
    assert personal_data.find_personal_data(docs.filter(F.lit(False))).count() == 0
