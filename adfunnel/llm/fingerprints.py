"""Document fingerprints by locally consistent parsing.

A text is cut into phrases where only the symbols nearby decide, so equal passages are cut
alike wherever they stand.  Deterministic coin tossing finds the cuts: each symbol is
replaced by the lowest bit in which it differs from its left neighbour, which after three
rounds leaves a few labels, and a phrase starts at each local maximum.  Every phrase gets a
name that is a hash of its symbols; the names are the next level's symbols.  The names of
phrases of some length are sampled into a fixed number of slots, whose agreement estimates
how much of two texts is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.texts import slices, text_bytes

SLOTS = 64         # sampled names, four hex digits each
FIRST_LEVEL = 3    # phrases of this level, some dozen bytes long, and above are sampled
EMPTY = "0000"
POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, 65)], np.uint64)


def _mix(names: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that sums of them are good hashes."""
    names = (names ^ names >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    names = (names ^ names >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return names ^ names >> np.uint64(32)


def _runs(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join equal neighbours to one symbol that tells their number."""
    change = np.ones(len(names), bool)
    change[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(change)
    count = np.diff(np.append(first, len(names))).astype(np.uint64)
    repeated = count > 1
    names = names[first]
    names[repeated] = _mix(names[repeated] + _mix(count[repeated]))
    return names, text[first]


def _toss(labels: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a label differs from the one on its left, plus that bit."""
    differs = labels ^ left
    lowest = differs & (~differs + np.uint64(1))
    place = np.bitwise_count(lowest - np.uint64(1)).astype(np.uint64)
    return place << np.uint64(1) | (labels & lowest != 0)


def _parse(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Name the phrases of a level; no phrase crosses from one text to the next."""
    names, text = _runs(names, text)
    starts = np.ones(len(names), bool)
    starts[1:] = text[1:] != text[:-1]
    labels = names
    for _ in range(3):
        left = np.roll(labels, 1)
        left[starts] = ~labels[starts]
        labels = _toss(labels, left)
    peak = starts.copy()
    peak[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:]) & ~starts[2:]
    # A start stands alone before a peak; a phrase has two symbols at least.
    peak[1:] &= starts[1:] | ~starts[:-1]
    first = np.flatnonzero(peak)
    inside = np.arange(len(names)) - np.repeat(first, np.diff(np.append(first, len(names))))
    return _mix(np.add.reduceat(_mix(names) * POWERS[inside % len(POWERS)], first)), text[first]


def _sketch(column: pa.Array) -> list[str]:
    data, ends = text_bytes(column)
    names, text = data.astype(np.uint64) + np.uint64(1), np.repeat(np.arange(len(column)), np.diff(ends))
    sampled = np.full(len(column) * SLOTS, ~np.uint64(0))
    level = 0
    while len(names):
        names, text = _parse(names, text)
        level += 1
        alone = np.bincount(text, minlength=len(column))[text] == 1
        taken = alone if level < FIRST_LEVEL else slice(None)
        np.minimum.at(sampled, text[taken] * SLOTS + (names[taken] >> np.uint64(58)).astype(np.int64),
                      names[taken] << np.uint64(6))
        names, text = names[~alone], text[~alone]
    shown = np.where(sampled == ~np.uint64(0), 0, sampled % np.uint64(65521) % np.uint64(65535) + np.uint64(1))
    hexed = shown.astype(">u2").tobytes().hex()
    width = 4 * SLOTS
    return [hexed[at:at + width] for at in range(0, len(hexed), width)]


def with_fingerprint(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Add each whole text's fingerprint, a string of 256 hex digits.

    Equal texts have equal fingerprints; null and empty texts have all zeros.  A column
    that has the result's name is replaced.
    """

    @F.arrow_udf("string")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([x for part in slices(batch, 256 << 10) for x in _sketch(part)], pa.string())

    return docs.withColumn(fingerprint, sketch(F.col(text)))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal slots among those that either fingerprint fills, 0 to 1.

    Two empty texts are alike (1); a missing fingerprint makes the result null.
    """

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        there = np.array(a.is_valid()) & np.array(b.is_valid())
        left, right = (np.frombuffer("".join(x.fill_null(EMPTY * SLOTS).to_pylist()).encode(), "S4").reshape(-1, SLOTS)
                       for x in (a, b))
        filled = ((left != EMPTY.encode()) | (right != EMPTY.encode())).sum(1)
        same = ((left == right) & (left != EMPTY.encode())).sum(1)
        return pa.array(np.where(filled > 0, same / np.maximum(filled, 1), 1.0), mask=~there)

    return compare(a, b)
