"""Language-model scores by prediction by partial matching (PPM).

The model is a trie of byte contexts with the bytes seen after each.  A byte is predicted
from the longest context that has been followed by it; for every longer one an escape
probability is paid, and the bytes seen there are excluded from the shorter one's
prediction.  A context estimates its escape as half its distinct bytes over its count
(method D), and shorter contexts count a byte once for each longer context it follows.

A text is modelled as its words, parted by blanks, and an end, so its probability can be
set against that of a word-frequency model, which is returned as a base.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyarrow.dataset import dataset
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adfunnel.llm.texts import slices, staged, text_bytes, words
from adfunnel.session import fresh_folder

ORDER = 5           # bytes of context
LOW = 2             # orders below this have few contexts, which every worker holds
END = b"\n"
FLUSH = 1_000_000   # distinct keys that a task counts before it passes them on


class Lookup:
    """A read-only hash table from 64-bit keys to numbers that looks up whole arrays.

    It has half as many slots again as keys.  Every worker process holds such tables, so
    their size is not rounded up to a power of two, which could double it.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.size = max(16, 3 * len(keys) // 2)
        self.keys = np.full(self.size, -1, np.int64)
        self.values = np.zeros(self.size, np.float32)
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slot[left]] == -1]
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot[left]] == keys[left]
            self.values[slot[left[placed]]] = values[left[placed]]
            left = left[~placed]
            slot[left] = (slot[left] + 1) % self.size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        return (mixed * np.uint64(self.size) >> np.uint64(32)).view(np.int64)

    def find(self, keys: np.ndarray, missing: float = np.nan) -> np.ndarray:
        slot = self._slot(keys)
        there = self.keys[slot]
        found = np.where(there == keys, self.values[slot], np.float32(missing))
        left = np.flatnonzero((there != keys) & (there != -1))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) % self.size
            there = self.keys[slot]
            same = there == keys[left]
            found[left[same]] = self.values[slot[same]]
            going = ~same & (there != -1)
            left, slot = left[going], slot[going]
        return found


def _prepared(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The words and their bounds by text, and all n-grams of bytes with their texts' bounds."""
    flat, bounds = words(column)
    joined = pc.binary_join(pa.LargeListArray.from_arrays(bounds, flat), pa.scalar(" ", flat.type))
    lead, end, none = (pa.scalar(x, flat.type) for x in ("\n" * ORDER, "\n", ""))
    data, ends = text_bytes(pc.binary_join_element_wise(lead, joined, end, none))
    codes = np.zeros(len(data), np.int64)
    for back in range(ORDER + 1):
        codes[back:] |= data[:len(data) - back].astype(np.int64) << 8 * back
    inside = np.ones(len(data), bool)
    inside[(ends[:-1, None] + np.arange(ORDER)).ravel()] = False
    return flat, bounds, codes[inside], ends - ORDER * np.arange(len(ends))


def _word_keys(flat: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 63-bit hash for each distinct word, and which of them each word is."""
    coded = flat.dictionary_encode()
    keys = np.array([xxhash.xxh64_intdigest(word) >> 1 for word in coded.dictionary.cast(pa.large_binary()).to_pylist()],
                    np.int64)
    return keys, coded.indices.to_numpy()


END_KEY = xxhash.xxh64_intdigest(END) >> 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and n-grams, summed up within the task as far as memory allows."""
    _loaded.cache_clear()   # a worker that scored texts before still holds that model
    held: dict[str, list] = {"word": [], "bytes": []}

    def summed(kind: str) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(part) for part in zip(*held[kind]))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[first], np.add.reduceat(counts, first)

    def passed_on(kind: str) -> pa.RecordBatch:
        keys, counts = held[kind][0]
        held[kind] = []
        return pa.RecordBatch.from_arrays([pa.array([kind] * len(keys)), pa.array(keys), pa.array(counts)],
                                          ["kind", "key", "count"])

    for batch in batches:
        for part in slices(batch.column(0), 1 << 20, 4096):
            flat, _, codes, _ = _prepared(part)
            keys, which = _word_keys(flat)
            held["word"].append((np.append(keys, END_KEY), np.append(np.bincount(which, minlength=len(keys)), len(part))))
            held["bytes"].append(np.unique(codes, return_counts=True))
            for kind, parts in held.items():
                if sum(len(keys) for keys, _ in parts) > FLUSH:
                    held[kind] = [summed(kind)]
                    if len(held[kind][0][0]) > FLUSH // 2:
                        yield passed_on(kind)
    for kind, parts in held.items():
        if parts:
            held[kind] = [summed(kind)]
            yield passed_on(kind)


@dataclass
class Trie:
    """For each order, log10 of a byte's probability and of the cost of a context's escape."""

    bytes: list[Lookup] = field(default_factory=list)
    escapes: list[Lookup] = field(default_factory=list)
    unseen: float = -np.log10(256)
    whole: bool = True  # else it lacks rare contexts

    @classmethod
    def of(cls, codes: np.ndarray, counts: np.ndarray) -> Trie:
        """``codes`` are distinct n-grams in ascending order."""
        if not len(codes):
            return cls()
        levels = [(codes, counts)]
        for order in range(ORDER - 1, -1, -1):
            levels.append(np.unique(levels[-1][0] & ((1 << 8 * (order + 1)) - 1), return_counts=True))
        trie = cls()
        for codes, counts in levels[::-1]:
            first = np.flatnonzero(np.diff(codes >> 8, prepend=-1))
            distinct, total = np.diff(np.append(first, len(codes))), np.add.reduceat(counts, first)
            chance = (counts - 0.5) / np.repeat(total, distinct)
            escape = distinct / (2 * total)
            if trie.bytes:
                shorter = 10.0 ** trie.bytes[-1].find(codes & ((1 << 8 * len(trie.bytes)) - 1))
                escape = escape / np.maximum(1 - np.add.reduceat(shorter, first), 1e-6)
            else:
                trie.unseen = -np.log10(max(256 - len(codes), 1))
            trie.bytes.append(Lookup(codes, np.log10(chance)))
            trie.escapes.append(Lookup(codes[first] >> 8, np.log10(escape)))
        return trie

    @classmethod
    def held(cls, nodes: pa.Table, orders: int, whole: bool) -> Trie:
        """A trie of the n-grams of some contexts, as ``_levels`` gives them."""
        order, codes, chance, escape = (nodes.column(name).to_numpy() for name in ("order", "key", "chance", "escape"))
        trie = cls(unseen=-np.log10(max(256 - np.count_nonzero(order == 0), 1)), whole=whole)
        for level in range(orders):
            here = order == level
            contexts, first = np.unique(codes[here] >> 8, return_index=True)
            trie.bytes.append(Lookup(codes[here], chance[here]))
            trie.escapes.append(Lookup(contexts, escape[here][first]))
        return trie

    def lengths(self, codes: np.ndarray) -> np.ndarray:
        """log10 of the probability of each n-gram's last byte after the others.

        It is NaN where that depends on a context that the trie lacks.
        """
        unknown = 0.0 if self.whole else np.nan
        total, left = np.zeros(len(codes)), np.arange(len(codes))
        for order in range(len(self.bytes) - 1, -1, -1):
            here = codes[left] & ((1 << 8 * (order + 1)) - 1)
            found = self.bytes[order].find(here)
            seen = ~np.isnan(found)
            total[left[seen]] += found[seen]
            left, here = left[~seen], here[~seen]
            total[left] += self.escapes[order].find(here >> 8, unknown)
        total[left] += self.unseen
        return total


def _last(count: int, code: str = "key") -> Column:
    """The last bytes of an n-gram."""
    return F.col(code).bitwiseAND(F.lit((1 << 8 * count) - 1))


def _levels(grams: DataFrame) -> DataFrame:
    """What ``Trie.of`` finds, from any number of n-grams.

    Returns the n-grams of each ``order`` with their ``chance``, and the ``escape`` and the ``total`` count of their
    context.  A context is followed by 256 bytes at most, and so is no n-gram led by more.
    """
    counts = [grams]
    for size in range(ORDER, 0, -1):
        counts.append(staged(counts[-1].groupBy(_last(size).alias("key")).agg(F.count("*").alias("count")), "level"))
    context = Window.partitionBy(F.shiftright("key", 8))
    levels: list[DataFrame] = []
    for order, level in enumerate(reversed(counts)):
        if levels:
            shorter = levels[-1].select(F.col("key").alias("end"), F.pow(F.lit(10.0), "chance").alias("shorter"))
            level = level.withColumn("end", _last(order)).join(shorter, "end")
        else:
            level = level.withColumn("shorter", F.lit(0.0))
        total = F.sum("count").over(context)
        escape = F.count("*").over(context) / (2 * total) / F.greatest(1 - F.sum("shorter").over(context), F.lit(1e-6))
        levels.append(staged(level.select(
            F.lit(order).alias("order"), "key", F.log10((F.col("count") - 0.5) / total).alias("chance"),
            F.log10(escape).alias("escape"), total.alias("total")), "level"))
    return reduce(DataFrame.unionByName, levels)


def _node(order: int | Column, code: Column, escape: bool) -> Column:
    """One key for an n-gram of an order, or for a context's escape."""
    return code + F.lit(order).cast("bigint") * (1 << 48) + F.lit(int(escape) << 52)


@dataclass
class JoinedTrie:
    """The whole trie as tables, for n-grams that the workers' part cannot tell."""

    nodes: DataFrame  # node and value, for the orders from LOW on
    low: DataFrame    # for each pair of bytes, what the orders below LOW say

    @classmethod
    def of(cls, levels: DataFrame) -> JoinedTrie:
        high = levels.where(F.col("order") >= LOW)
        escapes = high.select(_node(F.col("order"), F.shiftright("key", 8), True).alias("node"), F.col("escape").alias("value"))
        nodes = high.select(_node(F.col("order"), F.col("key"), False).alias("node"), F.col("chance").alias("value"))
        low = Trie.held(levels.where(F.col("order") < LOW).toArrow(), LOW, True).lengths(np.arange(1 << 8 * LOW))
        return cls(staged(nodes.unionByName(escapes.dropDuplicates(["node"])), "trie"), levels.sparkSession.createDataFrame(
            pa.table({"end": np.arange(len(low)), "low": low})))

    def lengths(self, codes: DataFrame) -> DataFrame:
        """Each distinct ``code`` with its ``length``, as ``Trie.lengths`` has it."""
        nodes = [F.struct(F.lit(order).alias("order"), F.lit(escape).alias("escape"), _node(
            order, F.shiftright(_last(order + 1, "code"), 8) if escape else _last(order + 1, "code"), escape).alias("node"))
            for order in range(LOW, ORDER + 1) for escape in (False, True)]
        found = (codes.select("code").distinct().select("code", F.inline(F.array(*nodes))).join(self.nodes, "node", "left")
                 .groupBy("code").agg(F.collect_list(F.when(
                     F.col("value").isNotNull(), F.struct("order", "escape", "value"))).alias("parts")))
        found = found.withColumn("best", F.array_max(F.filter("parts", lambda at: ~at["escape"])))
        paid = F.filter("parts", lambda at: at["escape"] & (at["order"] > F.coalesce("best.order", F.lit(-1))))
        return found.withColumn("end", _last(LOW, "code")).join(F.broadcast(self.low), "end").select(
            "code", F.aggregate(paid, F.coalesce("best.value", "low"), lambda sum, at: sum + at["value"]).alias("length"))


@lru_cache(maxsize=1)
def _loaded(folder: str, whole: bool = True) -> tuple[Trie, Lookup]:
    """The trie and the counts of the frequent words, once for each worker process."""
    _loaded.cache_clear()   # let go of another model before this one is read, not after
    store, path = fs.FileSystem.from_uri(folder)

    def table(name: str) -> pa.Table:
        return dataset(f"{path}/{name}", filesystem=store, format="parquet").to_table()

    def columns(name: str) -> tuple[np.ndarray, np.ndarray]:
        return tuple(table(name).column(column).to_numpy() for column in ("key", "count"))

    if whole:
        codes, counts = columns("bytes")
        order = np.argsort(codes)
        trie = Trie.of(codes[order], counts[order])
    else:
        trie = Trie.held(table("nodes"), ORDER + 1, False)
    found = trie, Lookup(*columns("words"))
    pa.default_memory_pool().release_unused()
    return found


@dataclass
class LanguageModel:
    folder: str          # counts of n-grams and of the most frequent words, on shared storage
    rare: DataFrame      # key and count of all other words
    tokens: int          # words and ends in the training texts
    distinct: int
    joined: JoinedTrie | None = None  # if the workers hold only the frequent contexts


def _most_frequent(count: np.ndarray, size: np.ndarray, most: int) -> int:
    """The least count to hold if at most so many are to be; ``size`` is how many there are of each."""
    order = np.argsort(-count)
    fits = count[order][np.cumsum(size[order]) <= most]
    return int(fits[-1]) if len(fits) else 1 << 62


def fit_scores(docs: DataFrame, text: str = "text", frequent: int = 1_000_000,
               max_nodes: int = 8_000_000) -> LanguageModel:
    """Count the bytes and words of all given texts.

    Every worker process loads the trie from shared storage.  Of one with over ``max_nodes``
    n-grams it loads about so many, those of the most frequent contexts, and the others are
    joined.  Likewise at most ``frequent`` words are held.
    """
    counts = staged(docs.select(F.col(text).cast("string")).mapInArrow(_count, "kind string, key bigint, count bigint")
                    .groupBy("kind", "key").agg(F.sum("count").alias("count")), "counts")
    grams, words = (counts.where(F.col("kind") == kind).select("key", "count") for kind in ("bytes", "word"))
    folder, joined = fresh_folder(docs.sparkSession, "language-model"), None
    if grams.count() <= max_nodes:
        grams.write.parquet(f"{folder}/bytes")
    else:
        levels = _levels(grams)
        totals = levels.groupBy("total").agg(F.count("*").alias("size")).toPandas()
        least = _most_frequent(totals["total"].to_numpy(), totals["size"].to_numpy(), max_nodes)
        levels.where((F.col("total") >= least) | (F.col("order") < LOW)).drop("total").write.parquet(f"{folder}/nodes")
        joined = JoinedTrie.of(levels)
    sizes = words.groupBy("count").agg(F.count("*").alias("size")).toPandas()
    least = _most_frequent(sizes["count"].to_numpy(), sizes["size"].to_numpy(), frequent)
    words.where(F.col("count") >= least).write.parquet(f"{folder}/words")
    return LanguageModel(folder, words.where(F.col("count") < least),
                         int((sizes["count"] * sizes["size"]).sum()), int(sizes["size"].sum()), joined)


def with_scores(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``score``, the log10 probability of each whole text, and figures to set it against.

    ``n_tokens`` counts the words and the end, ``n_known`` those seen in training, and
    ``base_score`` is the log10 probability by word frequency alone.  A null text counts as
    empty, which is an end.  Columns of these names are replaced; rows may repeat.
    """
    folder, whole = model.folder, model.joined is None
    room = np.log10(model.tokens + 0.5 * (model.distinct + 1))

    @F.arrow_udf("struct<score:double,tokens:bigint,known:bigint,base:double,rare:array<bigint>,"
                 "codes:array<bigint>,times:array<bigint>>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie, frequent = _loaded(folder, whole)
        end = frequent.find(np.array([END_KEY]), 0.0)[0]
        for batch in batches:
            rows = [pa.array([], pa.struct([("score", pa.float64()), ("tokens", pa.int64()), ("known", pa.int64()),
                                            ("base", pa.float64()), *((name, pa.list_(pa.int64())) for name in ("rare", "codes", "times"))]))]
            for part in slices(batch, 1 << 20, 4096):
                flat, bounds, codes, ends = _prepared(part)
                keys, which = _word_keys(flat)
                seen = frequent.find(keys, 0.0)
                value = np.where(seen > 0, np.log10(seen + 0.5) - room, 0)[which]
                lengths = trie.lengths(codes)
                open_ones = np.flatnonzero(np.isnan(lengths))
                lengths[open_ones] = 0
                text = np.searchsorted(ends, open_ones, side="right") - 1
                pairs, times = np.unique(np.stack([text, codes[open_ones]]), axis=1, return_counts=True)
                starts = np.searchsorted(pairs[0], np.arange(len(part) + 1)).astype(np.int32)
                sums = [np.concatenate([[0], np.cumsum(x)]) for x in (value, seen[which] > 0, lengths)]
                base, known, score = (x[at[1:]] - x[at[:-1]] for x, at in zip(sums, (bounds, bounds, ends)))
                other = seen[which] == 0
                cuts = np.concatenate([[0], np.cumsum(other)])[bounds].astype(np.int32)
                rows.append(pa.StructArray.from_arrays(
                    [pa.array(score), pa.array(np.diff(bounds) + 1), pa.array(known + (end > 0)),
                     pa.array(base + np.log10(end + 0.5) - room),
                     pa.ListArray.from_arrays(cuts, pa.array(keys[which[other]])),
                     *(pa.ListArray.from_arrays(starts, pa.array(column)) for column in (pairs[1], times))],
                    ["score", "tokens", "known", "base", "rare", "codes", "times"]))
            yield pa.concat_arrays(rows)

    kept = [c for c in docs.columns if c not in (text, "score", "n_tokens", "n_known", "base_score")]
    found = staged(docs.select(*kept, measure(F.col(text).cast("string")).alias("_is"),
                               F.monotonically_increasing_id().alias("_row")), "scores")
    others = found.select("_row", F.explode("_is.rare").alias("key")).join(model.rare, "key", "left")
    others = others.groupBy("_row").agg(
        F.count("count").alias("_known"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5) - float(room)).alias("_base"))
    score = F.col("_is.score")
    if model.joined:
        left = found.select("_row", F.inline(F.arrays_zip(F.col("_is.codes").alias("code"), F.col("_is.times").alias("times"))))
        lengths = left.join(model.joined.lengths(left), "code").groupBy("_row").agg(
            F.sum(F.col("times") * F.col("length")).alias("_score"))
        found, score = found.join(lengths, "_row", "left"), score + F.coalesce("_score", F.lit(0.0))
    return found.join(others, "_row", "left").select(
        *kept, F.col("_is.tokens").alias("n_tokens"),
        (F.col("_is.known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (F.col("_is.base") + F.coalesce("_base", F.lit(0.0))).alias("base_score"),
        score.alias("score"))
