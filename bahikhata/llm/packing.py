"""Packing of tokenised documents into training sequences of one length."""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .words import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: Lengths are matched in steps of a 32nd of a sequence, by up to this many documents.
STEPS, DEPTH = 32, 4
#: Tokens that are packed together.
BLOCK_TOKENS = 2_000_000


@functools.cache
def encoder(path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file with a base64 token and its rank per line; the id after the last one is the end of a text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


@functools.cache
def combinations() -> np.ndarray:
    """Every way to fill ``STEPS`` with up to ``DEPTH`` lengths: a row per way, a column per length from 1."""
    ways = [c for n in range(1, DEPTH + 1)
            for c in itertools.combinations_with_replacement(range(1, STEPS + 1), n) if sum(c) == STEPS]
    return np.stack([np.bincount(c, minlength=STEPS + 1)[1:] for c in ways]).astype(float)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        slope = np.where(active, -np.inf, a.T @ (b - a @ x))
        if slope.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[slope.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if trial[active].min(initial=1) > 0:
                x = trial
                break
            down = active & (trial <= 0)
            x += (x[down] / np.maximum(x[down] - trial[down], 1e-300)).min() * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def fill(lengths: np.ndarray, size: int) -> np.ndarray:
    """Places for texts of ``lengths`` tokens, each under ``size``, in sequences of ``size``.

    Rows of (text, start, length, sequence, offset). Repeat counts of length
    combinations come from non-negative least squares against the histogram
    and are rounded down. All other texts are cut to fill the gaps of these
    sequences and then sequences of their own, so only the last one is short.
    """
    step = -(-lengths * STEPS // size)
    queues = [np.flatnonzero(step == s) for s in range(1, STEPS + 1)]
    left = np.array([len(q) for q in queues])
    ways = combinations()
    repeats = non_negative_least_squares(ways.T, left.astype(float))
    whole, used = [], np.zeros(0, np.int64)
    for way in np.argsort(-repeats)[:np.count_nonzero(repeats >= 1)]:
        parts = ways[way].astype(int)
        n = min(int(repeats[way]), (left[parts > 0] // parts[parts > 0]).min())
        first, offset = len(used), np.zeros(n, np.int64)
        for s in np.repeat(np.arange(STEPS), parts):
            text = queues[s][left[s] - n:left[s]]
            left[s] -= n
            whole.append(np.stack([text, 0 * text, lengths[text], first + np.arange(n), offset], 1))
            offset = offset + lengths[text]
        used = np.concatenate([used, offset])
    whole = np.concatenate(whole) if whole else np.zeros((0, 5), np.int64)

    # The last sequences are dissolved until the loose tokens fill the gaps of the others.
    loose = lengths.sum() - np.concatenate([[0], np.cumsum(used)])
    gaps = np.concatenate([[0], np.cumsum(size - used)])
    keep = int(np.flatnonzero(gaps <= loose)[-1])
    whole = whole[whole[:, 3] < keep]
    free = np.ones(len(lengths), bool)
    free[whole[:, 0]] = False
    free = np.flatnonzero(free)
    own = -(-max(0, loose[keep] - gaps[keep]) // size)
    room = np.concatenate([size - used[:keep], np.full(own, size)])
    texts, rooms = np.concatenate([[0], np.cumsum(lengths[free])]), np.concatenate([[0], np.cumsum(room)])
    cuts = np.unique(np.concatenate([texts, rooms[rooms < texts[-1]]]))
    at = cuts[:-1]
    text, seq = np.searchsorted(texts, at, "right") - 1, np.searchsorted(rooms, at, "right") - 1
    begun = np.concatenate([used[:keep], np.zeros(own, np.int64)])
    pieces = np.stack([free[text], at - texts[text], np.diff(cuts), seq, begun[seq] + at - rooms[seq]], 1)
    return np.concatenate([whole, pieces])


def pack(docs: DataFrame, vocabulary: str, size: int = 2048, end: int = 1) -> DataFrame:
    """Pieces of all documents in sequences of ``size`` tokens.

    A document is the ids of its text by the byte-level BPE file
    ``vocabulary`` (the same path on every executor) and then ``end``; strings
    of special tokens are ordinary text. Full sequences are cut from its
    front, and what remains is combined with others. Each task packs its own
    documents in blocks, so nothing is shuffled and one sequence per block
    is short. Returns a row per piece: ``doc_id``, ``start`` in the document,
    ``length``, ``ids`` (little-endian 32 bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in it. A null or empty text is the end id alone, repeated
    rows are packed each, no rows give no pieces.
    """
    def block(doc_ids: list, ids: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        n = np.array([len(x) for x in ids])
        full = n // size
        doc = np.repeat(np.arange(len(n)), full)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
        rows = [np.stack([doc, nth * size, 0 * doc + size, np.arange(len(doc)), 0 * doc], 1)]
        rest = np.flatnonzero(n % size)
        if len(rest):
            placed = fill(n[rest] % size, size)
            text = rest[placed[:, 0]]
            rows.append(np.stack([text, placed[:, 1] + full[text] * size, placed[:, 2],
                                  placed[:, 3] + len(doc), placed[:, 4]], 1))
        doc, start, length, sequence, offset = np.concatenate(rows).T
        cut = [ids[d][s:s + k].tobytes() for d, s, k in zip(doc, start, length)]
        columns = [pa.array([doc_ids[d] for d in doc], pa.int64()), start, length, pa.array(cut, pa.binary()), n[doc],
                   first + sequence, offset]
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names), first + int(sequence.max()) + 1

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, following = functools.partial(encoder(vocabulary).encode, allowed_special="all"), TaskContext.get().partitionId() << 40
        doc_ids, ids, held = [], [], 0
        for batch in slices(batches):
            doc_ids += batch.column("doc_id").to_pylist()
            for text in batch.column("text").to_pylist():
                ids.append(np.array([*encode(text or ""), end], "<u4"))
                held += len(ids[-1])
            if held >= BLOCK_TOKENS:
                out, following = block(doc_ids, ids, following)
                yield out
                doc_ids, ids, held = [], [], 0
        if ids:
            yield block(doc_ids, ids, following)[0]

    return docs.select("doc_id", "text").mapInArrow(packed, SCHEMA)
