"""Periodic runs of words: stretches in which the same few words come again and again.

The method follows the theorem that every run repeats a Lyndon word that is the longest
one starting at its place, in the order of the words or in the reversed order.  The first
phase of Baier's suffix sorter gives the lengths of these words directly: suffixes are put
into groups by their first word, and from the highest group down, each group lengthens the
words of the lower suffixes just before its members.  Where a Lyndon word follows itself,
comparing the text with itself at that distance, forward and back, gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.texts import slices, words

SHORTEST = 6        # words in a run, at least
TIMES = 4           # periods in a run, at least
AS_IS = bytes(range(256))


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word starting at each place of a text of numbers.

    ``order`` holds the suffixes group by group; ``start`` is where a suffix's group begins
    there, and ``end`` where the group that begins at a place ends.
    """
    n = len(letters)
    by_letter = np.argsort(letters, kind="stable")
    new = np.flatnonzero(np.diff(letters[by_letter], prepend=letters[by_letter[:1]] - 1))
    begins = np.repeat(new, np.diff(np.append(new, n)))
    order, start, slot, end = by_letter.tolist(), [0] * n, [0] * n, [0] * n
    for place, (suffix, begin) in enumerate(zip(order, begins.tolist())):
        start[suffix], slot[suffix], end[begin] = begin, place, place + 1
    before, length = [-1] * n, [1] * n
    top = n
    while top:
        first = start[order[top - 1]]
        group = sorted(order[first:top])
        top = first
        size = length[group[0]]
        follows: dict[int, int] = {}
        for suffix in group:
            # The nearest suffix before this one that lies in a lower group.
            low = suffix - 1
            while low >= 0 and start[low] >= first:
                low = before[low]
            before[suffix] = low
            if low >= 0:
                follows[low] = follows.get(low, 0) + 1
        # Suffixes that more members follow are higher: they leave their groups first.
        for times in sorted(set(follows.values()), reverse=True):
            moved = [suffix for suffix, count in follows.items() if count == times]
            ends: dict[int, int] = {}
            for suffix in moved:
                old = start[suffix]
                last = end[old]
                ends.setdefault(old, last)
                last -= 1
                end[old] = last
                other, place = order[last], slot[suffix]
                order[place], slot[other] = other, place
                order[last], slot[suffix] = suffix, last
                length[suffix] += times * size
            for suffix in moved:
                start[suffix] = end[start[suffix]]
            for old, last in ends.items():
                end[end[old]] = last
    return np.array(length)


def _same(letters: np.ndarray, a: int, b: int, step: int) -> int:
    """How many letters from places a < b on are equal, going forward (1) or back (-1)."""
    found, block = 0, 32
    while True:
        left = min(block, len(letters) - b if step > 0 else a + 1)
        if left <= 0:
            return found
        one = letters[a:a + left] if step > 0 else letters[a - left + 1:a + 1][::-1]
        two = letters[b:b + left] if step > 0 else letters[b - left + 1:b + 1][::-1]
        differs = one != two
        if differs.any():
            return found + int(differs.argmax())
        found, a, b, block = found + left, a + step * left, b + step * left, block * 4


def find_runs(letters: np.ndarray) -> list[tuple[int, int, int]]:
    """The start, length and smallest period of every run in a text of numbers, in that order."""
    runs = set()
    for text in (letters, -letters):
        size = lyndon_lengths(text)
        place = np.arange(len(text))
        follower = place + size
        inside = np.minimum(follower, len(text) - 1)
        again = (follower < len(text)) & (size[inside] == size) & (text[inside] == text)
        # A run holds three of its Lyndon words in a row; the first of them gives the run.
        reached: dict[int, int] = {}
        for at, period in zip(place[again].tolist(), size[again].tolist()):
            if at + period < reached.get(period, 0):
                continue
            on = _same(letters, at, at + period, 1)
            if on < period:
                continue
            reached[period] = at + period + on
            back = _same(letters, at - 1, at + period - 1, -1)
            if on + back + period >= max(SHORTEST, TIMES * period):
                runs.add((at - back, on + back + period, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _stretches(numbers: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of the texts that hold all runs, as start and end.

    Any three words in a row inside a run come at least three times in it, so a run lies
    within a stretch of such places.  They are counted by hash, which at worst finds more.
    """
    n = len(numbers)
    if n < SHORTEST:
        return
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)).astype(np.uint64)
    x = numbers.astype(np.uint64)
    mixed = text[:-2]
    for word in (x[:-2], x[1:-1], x[2:]):
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    bits = max(n - 1, 1).bit_length() + 3
    mixed >>= np.uint64(64 - bits)
    often = np.bincount(mixed.astype(np.int64), minlength=1 << bits)[mixed.astype(np.int64)] >= 3
    often &= text[:-2] == text[2:]
    # A stretch ends with its text.
    opens = often & (np.append([True], ~often[:-1]) | np.append([True], text[1:-2] != text[:-3]))
    closes = often & (np.append(~often[1:], [True]) | np.append(text[1:-2] != text[:-3], [True]))
    for start, end in zip(np.flatnonzero(opens), np.flatnonzero(closes) + 3):
        if end - start >= SHORTEST:
            yield int(start), int(end)


@dataclass
class Found:
    """The runs of a batch of texts: for each its text, start, length and period."""
    rows: np.ndarray
    flat: pa.Array
    bounds: np.ndarray

    def collapsed(self) -> pa.Array:
        """The words of each text without those that only repeat a run's first period."""
        edges = np.zeros(len(self.flat) + 1, np.int64)
        text, start, length, period = self.rows.T
        np.add.at(edges, self.bounds[text] + start + period, 1)
        np.add.at(edges, self.bounds[text] + start + length, -1)
        keep = np.cumsum(edges[:-1]) == 0
        ends = np.concatenate([[0], np.cumsum(keep)])[self.bounds]
        kept = pa.LargeListArray.from_arrays(pa.array(ends), self.flat.filter(pa.array(keep)).cast(pa.large_string()))
        return pc.binary_join(kept, pa.scalar(" ", pa.large_string()))


def runs_of_words(column: pa.Array) -> Found:
    """The runs of every text of a column."""
    flat, bounds = words(column, AS_IS)
    numbers = pc.index_in(flat, flat.unique()).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = []
    for start, end in _stretches(numbers, bounds):
        text = int(np.searchsorted(bounds, start, side="right")) - 1
        rows += [(text, start - int(bounds[text]) + at, length, period)
                 for at, length, period in find_runs(numbers[start:end])]
    return Found(np.array(sorted(rows, key=lambda r: (r[0], r[1], r[3])), np.int64).reshape(-1, 4), flat, bounds)


RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def with_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add each text's periodic runs of words, and the text without their repetitions.

    Words are parted by ASCII white space.  A run is a stretch of words that repeats its
    first ``period`` words (the fewest that do) at least four times and has six words or
    more, and that its neighbours do not continue.  Runs are sorted by start, then period,
    and may overlap.  ``collapsed`` holds the words, joined by single spaces, that no run
    contains after its first period.  A null or empty text has no runs and collapses to an
    empty one.  Columns that have the names of the results are replaced.
    """
    @F.arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for part in slices(batch, 4 << 20, 4096):
                found = runs_of_words(part)
                cuts = np.searchsorted(found.rows[:, 0], np.arange(len(part) + 1)).astype(np.int32)
                each = pa.StructArray.from_arrays([pa.array(c) for c in found.rows.T[1:]], ["start", "length", "period"])
                parts.append(pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(cuts), each), found.collapsed().cast(pa.string())],
                    ["runs", "collapsed"]))
            yield pa.concat_arrays(parts) if parts else pa.array(
                [], pa.struct([("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                               ("collapsed", pa.string())]))

    added = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (runs, collapsed) or c == text],
                        find(F.col(text)).alias("_repeats"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (runs, collapsed)]
    return added.select(*kept, F.col("_repeats.runs").alias(runs), F.col("_repeats.collapsed").alias(collapsed))
