"""Benchmark decontamination by multi-pattern search over words.

The test strings are all runs of a few words of the benchmark's items.  The search is
Wu and Manber's, with words for characters: a table tells for the last two words under
a window how far it may move without passing a test string; where it may not move, the
strings that end in these two words are compared with the text.  Many windows move over
one batch of texts at a time.

Tasks hold the test strings, so a large benchmark is searched for part by part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.texts import LOWER_ALNUM, slices, staged, words

TABLE_BITS = 18
LANE = 128  # words that one moving window covers


def _block(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two words' numbers."""
    mixed = (first.astype(np.uint32) * np.uint32(0x9E3779B1) ^ second.astype(np.uint32)) * np.uint32(0x85EBCA77)
    return mixed >> np.uint32(32 - TABLE_BITS)


class Strings:
    """Test strings of one length, in words, with their shift and suffix tables."""

    def __init__(self, rows: np.ndarray):
        self.length = rows.shape[1]
        self.shift = np.full(1 << TABLE_BITS, max(self.length - 1, 1), np.int32)
        for end in range(min(1, self.length - 1), self.length):
            block = _block(rows[:, max(end - 1, 0)], rows[:, end])
            np.minimum.at(self.shift, block, self.length - 1 - end)
        suffix = _block(rows[:, max(self.length - 2, 0)], rows[:, -1])
        self.order = np.argsort(suffix, kind="stable")
        self.rows = rows[self.order]
        self.bucket = np.searchsorted(suffix[self.order], np.arange((1 << TABLE_BITS) + 1)).astype(np.int32)

    def search(self, text: np.ndarray, start_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where strings occur and which; ``start_of`` is each word's text's first word."""
        at = np.arange(0, len(text), LANE)
        stop = np.minimum(at + LANE, len(text))
        places, strings = [], []
        while len(at):
            block = _block(text[np.maximum(at - (self.length > 1), 0)], text[at])
            shift = self.shift[block]
            end, block = at[shift == 0], block[shift == 0]
            inside = end - self.length + 1 >= start_of[end]
            end, block = end[inside], block[inside]
            count = self.bucket[block + 1] - self.bucket[block]
            end = np.repeat(end, count)
            string = np.repeat(self.bucket[block] - np.cumsum(count) + count, count) + np.arange(len(end))
            for back in range(self.length):
                same = text[end - back] == self.rows[string, self.length - 1 - back]
                end, string = end[same], string[same]
            places.append(end - self.length + 1)
            strings.append(self.order[string])
            at = at + np.maximum(shift, 1)
            left = at < stop
            at, stop = at[left], stop[left]
        return np.concatenate([np.empty(0, int), *places]), np.concatenate([np.empty(0, int), *strings])


@dataclass
class Part:
    """Test strings of some items of a benchmark."""
    vocabulary: pa.Array
    strings: list[Strings]
    items: list[tuple[np.ndarray, np.ndarray]]  # for each string, where its items start; the items
    names: np.ndarray

    def search(self, column: pa.Array) -> pa.Array:
        """Each text's number of words, the stretches of words inside test strings, and the items found."""
        flat, bounds = words(column, LOWER_ALNUM)
        text = pc.index_in(flat, self.vocabulary).fill_null(-1).to_numpy()
        start_of = np.repeat(bounds[:-1], np.diff(bounds))
        edges = np.zeros(len(text) + 1, np.int64)
        found = [np.empty((0, 2), np.int64)]
        for strings, (first, items) in zip(self.strings, self.items):
            place, string = strings.search(text, start_of)
            np.add.at(edges, place, 1)
            np.add.at(edges, place + strings.length, -1)
            count = first[string + 1] - first[string]
            item = items[np.repeat(first[string] - np.cumsum(count) + count, count) + np.arange(count.sum())]
            row = np.searchsorted(bounds, np.repeat(place, count), side="right") - 1
            found.append(np.unique(np.column_stack([row, item]), axis=0))
        hit = np.cumsum(edges[:-1]) > 0
        apart = np.zeros(len(text) + 1, bool)
        apart[bounds] = True
        starts = np.flatnonzero(hit & (apart[:-1] | ~np.append(False, hit[:-1])))
        ends = np.flatnonzero(hit & (apart[1:] | ~np.append(hit[1:], False))) + 1
        row = np.searchsorted(bounds, starts, side="right") - 1
        found = np.unique(np.concatenate(found), axis=0)

        def lists(rows: np.ndarray, values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(len(column) + 1)).astype(np.int32), values)

        stretches = pa.StructArray.from_arrays([pa.array(starts - bounds[row]), pa.array(ends - bounds[row])], ["start", "end"])
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(bounds)), lists(row, stretches), lists(found[:, 0], pa.array(self.names[found[:, 1]], pa.string()))],
            ["words", "stretches", "items"])


def _part(rows: list, window: int) -> Part:
    flat, bounds = words(pa.array([r[1] for r in rows], pa.string()), LOWER_ALNUM)
    vocabulary = flat.unique()
    numbers = pc.index_in(flat, vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    names, name_of = np.unique([r[0] or "" for r in rows], return_inverse=True)
    named = np.array([r[0] is not None for r in rows], bool)
    size = np.diff(bounds)
    strings, items = [], []
    for length in np.unique(np.minimum(size, window)):
        if not length:
            continue
        # All places where a string of this length starts, and the row each belongs to.
        having = np.flatnonzero(np.minimum(size, window) == length)
        count = size[having] - length + 1
        row = np.repeat(having, count)
        start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + bounds[row]
        distinct, string = np.unique(numbers[start[:, None] + np.arange(length)], axis=0, return_inverse=True)
        pairs = np.unique(np.column_stack([string.ravel(), name_of[row]])[named[row]], axis=0)
        strings.append(Strings(distinct))
        items.append((np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1]))
    return Part(vocabulary, strings, items, names.astype(object))


@dataclass
class Benchmark:
    """Items to search for, in as many parts as their size calls for."""
    items: DataFrame
    parts: int
    window: int

    def part(self, number: int) -> Part:
        chosen = self.items.where(F.pmod(F.xxhash64(*self.items.columns), F.lit(self.parts)) == number)
        return _part(sorted(chosen.collect(), key=str), self.window)


def prepare_benchmark(benchmark: DataFrame, text: str = "text", key: str = "item_id", window: int = 10,
                      part_bytes: int = 32 << 20) -> Benchmark:
    """Prepare the test strings: each item's runs of ``window`` words, or its fewer words.

    Items without words have no test string; repeated items count once, and an item without
    a key marks words but is not listed.  Items with more than ``part_bytes`` of text make
    several parts, each of which tasks hold in memory for a pass of its own over the texts.
    """
    items = benchmark.select(F.col(key).cast("string"), text).distinct()
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return Benchmark(items, max(1, -(-size // part_bytes)), window)


STRETCHES = "array<struct<start:bigint,end:bigint>>"


def _covered(stretches: Column) -> Column:
    """How many words lie in at least one of the stretches."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))

    def add(so_far: Column, stretch: Column) -> Column:
        new = F.greatest(stretch["end"] - F.greatest(stretch["start"], so_far["end"]), F.lit(0).cast("long"))
        return F.struct(F.greatest(so_far["end"], stretch["end"]).alias("end"), (so_far["total"] + new).alias("total"))

    return F.aggregate(F.array_sort(stretches), start, add, lambda x: x["total"])


def _searcher(spark: SparkSession, part: Part) -> Callable[[str], Column]:
    shared = spark.sparkContext.broadcast(part)

    @F.arrow_udf(f"struct<words:bigint,stretches:{STRETCHES},items:array<string>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        empty = pa.array([""], pa.string())
        for batch in batches:
            parts = [shared.value.search(part) for part in slices(batch, 4 << 20, 4096)]
            yield pa.concat_arrays(parts or [shared.value.search(empty).slice(1)])

    return search


def with_contamination(docs: DataFrame, benchmark: Benchmark, text: str = "text",
                       words: str = "n_words", hits: str = "n_hit", items: str = "items") -> DataFrame:
    """Add each text's number of words, of words inside test strings, and the items found.

    Words are runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower
    case.  A null text has no words.  Items are listed once each, sorted as strings.
    Columns that have the names of the results are replaced.
    """
    # Names of working columns are longer than any of the table's, so they clash with none.
    free = "_" * (1 + max(map(len, [*docs.columns, words, hits, items])))
    found = []
    for number in range(benchmark.parts):
        column = f"{free}{number}"
        docs = docs.withColumn(column, _searcher(docs.sparkSession, benchmark.part(number))(F.col(text)))
        if benchmark.parts > 1:
            docs = staged(docs, "searched")
        found.append(F.col(column))
    all_items = F.flatten(F.array(*[f["items"] for f in found]))
    return docs.withColumns({
        words: found[0]["words"], hits: _covered(F.flatten(F.array(*[f["stretches"] for f in found]))),
        items: F.array_sort(F.array_distinct(all_items))}).drop(*[f"{free}{n}" for n in range(benchmark.parts)])
