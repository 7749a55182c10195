"""Fill-in-the-middle texts: a model learns to write the middle after it has read what surrounds it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import slices, utf8

#: Stand before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class CodePoints:
    """Converts offsets of UTF-8 bytes to code points and back.

    Only characters of several bytes are recorded, with the bytes that they
    have in excess of one. Everywhere else the two offsets run in step.
    """

    def __init__(self, data: np.ndarray):
        self.byte = np.flatnonzero(data >= 0xC0)
        self.excess = np.concatenate([[0], np.cumsum(1 + (data[self.byte] >= 0xE0) + (data[self.byte] >= 0xF0))])
        self.point = self.byte - self.excess[:-1]

    def of_bytes(self, at: np.ndarray) -> np.ndarray:
        return at - self.excess[np.searchsorted(self.byte, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        return at + self.excess[np.searchsorted(self.point, at)]


class Lines:
    """Lines of each text, with the line ends that close them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, points: CodePoints):
        self.ends, self.offsets = np.flatnonzero(data == 10) + 1, offsets
        self.first = np.searchsorted(self.ends, offsets, "right")
        last = np.concatenate([[0], self.ends])[self.first[1:]]  # where the last line end before each text's end is
        self.n = np.diff(self.first) + (np.maximum(last, offsets[:-1]) < offsets[1:])

    def cut(self, n: np.ndarray) -> np.ndarray:
        """Byte offset after the first ``n`` lines of each text."""
        ends = np.append(self.ends, 0)[np.minimum(self.first[:-1] + np.maximum(n, 1) - 1, len(self.ends))]
        return np.where(n == 0, self.offsets[:-1], np.where(n > np.diff(self.first), self.offsets[1:], ends))


class Characters:
    """Code points of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, points: CodePoints):
        self.points, at = points, points.of_bytes(offsets)
        self.start, self.n = at[:-1], np.diff(at)

    def cut(self, n: np.ndarray) -> np.ndarray:
        return self.points.to_bytes(self.start + n)


UNITS = {"line": Lines, "character": Characters}


def rearranged(docs: DataFrame, unit: str = "line", percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every row of ``docs`` (``doc_id, text``).

    A text of ``n`` units is cut at two places that follow from ``seed`` and
    its id. ``percent`` of the texts are rearranged, and of these
    ``suffix_first`` percent have the form ``spm`` (suffix, prefix, middle),
    the others ``psm``. The rest stay ``plain``, as do texts that are null,
    empty or hold a marker; these have no numbers of characters. A null id
    counts as empty text, and rows with equal ids are cut alike.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("drawn", 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def arrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            data, offsets = utf8(texts)
            points = CodePoints(data)
            units = UNITS[unit](data, offsets, points)
            h = [np.asarray(batch.column(f"h{i}")) for i in range(1, 5)]
            one, two = h[0] % (units.n + 1), h[1] % (units.n + 1)
            a, d = offsets[:-1], offsets[1:]
            b, c = units.cut(np.minimum(one, two)), units.cut(np.maximum(one, two))
            marked = np.asarray(pc.match_substring_regex(texts.fill_null(""), f"{PREFIX}|{SUFFIX}|{MIDDLE}"))
            form = np.where(marked | (a == d) | (h[2] % 100 >= percent), "plain", np.where(h[3] % 100 < suffix_first, "spm", "psm"))
            raw, out = memoryview(data.tobytes()), []
            p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
            for how, a_, b_, c_, d_ in zip(form, a, b, c, d):
                prefix, middle, suffix = raw[a_:b_], raw[b_:c_], raw[c_:d_]
                out.append(b"".join([p, prefix, s, suffix, m, middle] if how == "psm" else
                                    [s, suffix, p, prefix, m, middle] if how == "spm" else [raw[a_:d_]]))
            before, between = (np.diff(points.of_bytes(np.stack([x, y])), axis=0)[0] for x, y in ((a, b), (b, c)))
            plain = form == "plain"
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(units.n), pa.array(form.tolist(), pa.string()), pa.array(before, mask=plain),
                 pa.array(between, mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text", drawn.alias("drawn")).select("doc_id", "text", *draws).mapInArrow(
        arrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearranged`` had."""
    def part(after: str, before: str | None = None) -> Column:
        rest = F.split_part(output, F.lit(after), F.lit(2))
        return rest if before is None else F.split_part(rest, F.lit(before), F.lit(1))

    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), part(MIDDLE), part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), part(MIDDLE), part(SUFFIX, PREFIX))).otherwise(output))
