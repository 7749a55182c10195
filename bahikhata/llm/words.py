"""Words and word hashes of whole text columns, as numpy arrays.

The helpers work on the UTF-8 bytes of an Arrow text column. Separators are
ASCII bytes, so a multi-byte character is never cut. Hashes are 64 bit: two
different words (or word sequences) of a corpus share one about never.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

#: A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: True for bytes of words: all but white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: True for bytes of words: ASCII digits and letters, and all non-ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[65:91] = ALNUM[128:] = True

ODD = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


class Words(NamedTuple):
    data: np.ndarray  # lower-cased bytes of all texts
    starts: np.ndarray
    ends: np.ndarray
    per_row: np.ndarray  # words of each text

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.concatenate([[0], np.cumsum(self.per_row)])


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; a longer text is a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = np.cumsum(np.diff(utf8(batch.column(text))[1]))
        begin = 0
        while begin < batch.num_rows:
            before = at[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(at, before + size, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offset of each row; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split(column: pa.Array, letters: np.ndarray = ALNUM) -> Words:
    """Words of every text: the longest runs of the bytes that ``letters`` marks."""
    data, offsets = utf8(column)
    data = LOWER[data]
    inside = letters[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | begins[1:-1]
    ends[:-1] &= ~inside[1:] | begins[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    power = np.full(len(words.data), _BASE)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.zeros(len(power) + 1, np.uint64)
    np.cumsum(_LETTER[words.data] * power, out=total[1:])
    power[1:], power[0] = _INVERSE, 1
    np.multiply.accumulate(power, out=power)
    return mixed((total[words.ends] - total[words.starts]) * power[words.starts])


def runs(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of each ``k`` consecutive words, over the borders of texts too."""
    n = max(0, len(words) - k + 1)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * _BASE + words[i:i + n]
    return mixed(out)


def shingles(words: Words, k: int, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's ``k``-word shingles and the index of their first words; ``known``: the words' hashes."""
    grams = runs(hashes(words) if known is None else known, k)
    at = np.flatnonzero(np.arange(len(grams)) + k <= np.repeat(words.first[1:], words.per_row)[:len(grams)])
    return grams[at], at


def hashed(text: str, letters: np.ndarray = ALNUM) -> np.ndarray:
    """Word hashes of one text."""
    return hashes(split(pa.array([text]), letters))
