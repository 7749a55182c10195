"""Personal data in texts: addresses, numbers of people and accounts, and what opens their accounts.

An automaton finds the few signs that such data cannot do without. From each of
them a parser reads to both ends and checks what it read, so the rest of a
text is passed over once, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import slices

#: Kinds of spans in their order at one place.
KINDS = ("email", "ip", "card", "phone", "iban", "account", "login", "secret")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]+)*+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may stand between a cue and its value.
IBAN = re.compile(r"(?: ?(?:no\.?|number))?[ :=#]{0,3}([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})(?![a-z0-9])")
ACCOUNT = re.compile(r"(?: ?(?:no\.?|number|id))?[ :=#]{1,3}([0-9](?:[ -]?[0-9]){5,17})(?![0-9])")
SECRET = re.compile(r"[\"']? ?[:=] ?[\"']?([a-z0-9_/+.~-]{12,}+)")
LOGIN = re.compile(r"[^\s/?#@:\"'<>]++:[^\s/?#@\"'<>]++@[a-z0-9.-]*[a-z0-9]")

CUES = {"iban": ("iban",), "account": ("account", "acct", "a/c"), "login": ("://",),
        "secret": ("token", "secret", "password", "passwd", "api_key", "api-key", "apikey", "access_key")}


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def iban(account: str) -> bool:
    """Whether the check digits of an international account number are right."""
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


class Reader:
    """Reads the spans of one text from anchors, which come in order."""

    def __init__(self, text: str, lower: str):
        self.text, self.lower, self.spans = text, lower, []
        self.end = dict.fromkeys(KINDS, 0)  # up to where each kind has read

    def add(self, kind: str, start: int, end: int) -> None:
        self.spans.append((start, KINDS.index(kind), end))
        self.end[kind] = end

    def at_sign(self, at: int) -> None:
        domain, start = DOMAIN.match(self.text, at + 1), at
        if domain:
            while start > self.end["email"] and self.text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                self.add("email", start, domain.end())

    def plus(self, at: int) -> None:
        found = PHONE.match(self.text, at)
        if found and 10 <= sum("0" <= c <= "9" for c in found[0]) <= 15:
            self.add("phone", at, found.end())

    def digit(self, at: int) -> None:
        if at >= self.end["card"]:
            found = DIGITS.match(self.text, at)
            digits = found[0].replace(" ", "").replace("-", "")
            self.end["card"] = found.end()
            if 14 <= len(digits) <= 19 and luhn(digits):
                self.add("card", at, found.end())
        if at >= self.end["ip"]:
            found = DOTTED.match(self.text, at)
            parts, start = found[0].split("."), at
            for i in range(0, len(parts) - 3, 4):
                four = parts[i:i + 4]
                end = start + sum(map(len, four)) + 3
                if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                    self.add("ip", start, end)
                start = end + 1
            self.end["ip"] = found.end()

    def cue(self, kind: str, value: re.Pattern, check: Callable[[str], bool], start: int, end: int) -> None:
        found = value.match(self.lower, end)
        whole = start == 0 or not self.lower[start - 1].isalnum()
        if found and whole and found.start(1) >= self.end[kind] and check(found[1]):
            self.add(kind, *found.span(1))

    def scheme(self, start: int, end: int) -> None:
        found = LOGIN.match(self.lower, end)
        if found:
            while start > self.end["login"] and self.lower[start - 1].isascii() and self.lower[start - 1].isalpha():
                start -= 1
            self.add("login", start, found.end())


def mixed_signs(value: str) -> bool:
    """Secrets have digits and letters; words and numbers alone are none."""
    return any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


@cache
def anchors() -> ahocorasick.Automaton:
    """Finds every sign from which a parser of ``Reader`` starts, with its length."""
    found = ahocorasick.Automaton()
    for sign, read in [("@", Reader.at_sign), ("+", Reader.plus), *((str(d), Reader.digit) for d in range(10))]:
        found.add_word(sign, (1, lambda reader, start, end, read=read: read(reader, start)))
    values = {"iban": (IBAN, iban), "account": (ACCOUNT, lambda value: True), "secret": (SECRET, mixed_signs)}
    for kind, cues in CUES.items():
        for cue in cues:
            found.add_word(cue, (len(cue), Reader.scheme if kind == "login" else lambda reader, start, end, kind=kind: reader.cue(
                kind, *values[kind], start, end)))
    found.make_automaton()
    return found


def spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all personal data in ``text``, in order; ``kind`` counts from 0 in ``KINDS``."""
    lower = text.encode().lower().decode()  # A-Z only, so that every place stays the same
    reader = Reader(text, lower)
    for last, (length, read) in anchors().iter(lower):
        read(reader, last + 1 - length, last + 1)
    return sorted(reader.spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` (``kind, start, end`` in code points, end exclusive) of every row of ``docs`` (``doc_id, text``).

    * ``email``, ``ip``, ``phone`` (with a leading plus) and ``card`` (with a right check digit)
    * ``iban`` and ``account``: numbers after a word that announces them
    * ``login``: a link with a user's name and password
    * ``secret``: a token or password after its name

    Spans of one kind do not overlap, and come by start, then in this order
    of ``KINDS``. A null or empty text has none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans(text or "")]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, span)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs``, all columns as they are, with ``[kind]`` in the place of personal data in ``text``; of overlapping spans the first counts."""
    def mask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for text in batch.column("text").to_pylist():
                parts, done = [], 0
                for start, k, end in spans(text or ""):
                    if start >= done:
                        parts += [text[done:start], f"[{KINDS[k]}]"]
                        done = end
                texts.append(None if text is None else "".join(parts) + text[done:])
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(mask, docs.schema)
