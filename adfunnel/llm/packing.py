"""Packing documents into fixed-length token sequences as a cutting-stock problem.

A document is cut after every full sequence; what remains is a piece to be packed.  The
pieces are counted by length, and column generation finds how often to use which pattern
of lengths: a linear program over the patterns found so far prices each length, and a
knapsack search over these prices finds the pattern that would improve it most.  The
n-th piece of a length then belongs to a place in a sequence that follows from the
plan alone, so pieces are placed in parallel.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adfunnel.llm.texts import slices, staged

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 100_000  # characters of white space that are not left to SPLIT, whose search backtracks through them
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)
END_OF_TEXT = 0
GRAIN = 4  # lengths are rounded up to multiples of this in the plan
BROADCAST_BYTES = 64 << 20


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("pieces", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text, in which the names of special tokens are ordinary text.

    As SPLIT has it, a run of white space is one part but for its last character, which
    goes with what follows.
    """
    if len(text) < LONG:
        return encoding.encode_to_numpy(text)
    parts, start = [], 0
    for run in LONG_SPACE.finditer(text):
        stop = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[start:run.start()]),
                  np.array(encoding._encode_single_piece(text[run.start():stop]), np.uint32)]
        start = stop
    return np.concatenate([*parts, encoding.encode_to_numpy(text[start:])])


def tokenize(docs: DataFrame, vocabulary: str, capacity: int, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Cut each whole text's tokens, closed by id 0, into pieces of ``capacity`` and a rest.

    ``tokens`` holds the ids as little-endian 32-bit numbers.  ``chunk`` and ``rank`` number
    the pieces of a task by length class, which ``pack`` turns into places.
    """
    with open(vocabulary, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, chunk = _encoding(shared.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity // GRAIN + 2, np.int64)
        for batch in batches:
            done = 0
            for part in slices(batch.column("text"), 4 << 20, 4096):
                rows = []
                for at, value in enumerate(part.to_pylist(), done):
                    ids = np.append(token_ids(encoding, value or ""), np.uint32(END_OF_TEXT)).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        piece = ids[start:start + capacity]
                        size = -(-len(piece) // GRAIN)
                        rows.append((at, start, len(piece), len(ids), piece.tobytes(), size, seen[size]))
                        seen[size] += 1
                done += len(part)
                at, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(at)), pa.array([chunk] * len(at), pa.int32()),
                     *(pa.array(column, type) for column, type in zip(columns, (
                         pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())))],
                    ["id", "chunk", "start", "length", "doc_tokens", "tokens", "size", "rank"])

    schema = (f"id {docs.schema[key].dataType.simpleString()}, chunk int, start bigint, length bigint, "
              "doc_tokens bigint, tokens binary, size int, rank bigint")
    return docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(cut, schema)


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of the greatest price that fits, by dynamic programming over the room."""
    value, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if fits[room]:
            gain = value[room - sizes[:fits[room]]] + prices[:fits[room]]
            best = int(gain.argmax())
            if gain[best] > value[room] + 1e-12:
                value[room], pick[room] = gain[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            pattern[pick[room]] += 1
            room -= sizes[pick[room]]
    return value[capacity], pattern


def _first_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """A pattern for each size to start from: with the size that fills a sequence up, or alone."""
    patterns = np.diag(capacity // sizes).astype(float)
    place = {int(size): at for at, size in enumerate(sizes)}
    for size, at in place.items():
        other = place.get(capacity - size, at)
        if other != at and (demand[at], at) < (demand[other], other):
            patterns[[at, other], at] = 1
    return patterns


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int,
                     gap: float = 0.001) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each size) and how often to use them, to pack all of ``demand``.

    ``sizes`` ascend.  The simplex method ends when a pattern can hardly improve the linear
    program or all pieces fill its sequences but for a share of ``gap``; whole uses are taken
    from it, and first-fit packs the few pieces left.
    """
    patterns = _first_patterns(sizes, demand, capacity)
    inverse = np.linalg.inv(patterns)
    uses = np.maximum(inverse @ demand, 0)
    least = (1 + gap) * (sizes @ demand) / capacity
    while uses.sum() > least:
        prices = inverse.sum(0)
        worth, pattern = _best_pattern(sizes, prices, capacity)
        if worth <= 1 + gap:  # prices / worth bound the optimum from below
            break
        change = inverse @ pattern
        ratio = np.full(len(uses), np.inf)
        np.divide(uses, change, out=ratio, where=change > 1e-9)
        out = int(ratio.argmin())
        uses = np.maximum(uses - ratio[out] * change, 0)
        uses[out] = ratio[out]
        patterns[:, out] = pattern
        inverse[out] /= change[out]
        others = np.arange(len(uses)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
    whole = np.floor(uses + 1e-6).astype(int)
    left = demand - (patterns @ whole).round().astype(int)
    while (left < 0).any():  # rounding gave a size more places than pieces
        whole[np.flatnonzero((patterns[left < 0] > 0).any(0) & (whole > 0))[0]] -= 1
        left = demand - (patterns @ whole).round().astype(int)
    plan = [({int(sizes[i]): int(pattern[i]) for i in np.flatnonzero(pattern)}, int(n))
            for pattern, n in zip(patterns.T, whole) if n]
    bins: list[list] = []
    for size in np.repeat(sizes, left)[::-1].tolist():
        place = next((b for b in bins if b[0] >= size), None)
        if place is None:
            bins.append(place := [capacity, Counter()])
        place[0] -= size
        place[1][size] += 1
    return plan + [(dict(content), 1) for _, content in bins]


@dataclass
class Plan:
    """For each size: from which piece on, the first sequence, pieces in each and their first slot."""

    places: dict[int, tuple[np.ndarray, ...]]

    @classmethod
    def of(cls, patterns: list[tuple[dict[int, int], int]]) -> Plan:
        rows: dict[int, list] = {}
        filled: Counter = Counter()
        sequence = 0
        for pattern, uses in patterns:
            slot = 0
            for size, count in sorted(pattern.items(), reverse=True):
                rows.setdefault(size, []).append((filled[size], sequence, count, slot))
                filled[size] += count * uses
                slot += count
            sequence += uses
        return cls({size: tuple(np.array(column) for column in zip(*places)) for size, places in rows.items()})

    def place(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, slot = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        for one in np.unique(size):
            rows = size == one
            first, begins, count, slots = self.places[int(one)]
            at = np.searchsorted(first, rank[rows], side="right") - 1
            inside = rank[rows] - first[at]
            sequence[rows] = begins[at] + inside // count[at]
            slot[rows] = slots[at] + inside % count[at]
        return sequence, slot


def pack(docs: DataFrame, vocabulary: str | None = None, key: str = "doc_id", text: str = "text",
         capacity: int = 1024, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` tokens with little padding.

    ``vocabulary`` is a file of byte-pair ranks, by default ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names.  Returns a row per piece: the key, ``start`` in its
    text's tokens, ``length``, ``doc_tokens``, ``tokens`` (little-endian 32-bit ids), and
    ``sequence_id`` and ``offset``, where the piece lies.  Null and empty texts are one end
    token.  Each row is packed, repeated keys included; no row gives an empty result.
    """
    spark = docs.sparkSession
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = staged(tokenize(docs, vocabulary, capacity, key, text), "pieces")
    counts = pieces.groupBy("chunk", "size").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("size").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = staged(counts.withColumn("base", F.coalesce(F.sum("pieces").over(before), F.lit(0))), "piece-counts")
    demand = counts.groupBy("size").agg(F.sum("pieces")).orderBy("size").collect()
    if not demand:
        places = Plan({})
    else:
        sizes, pieces_of = (np.array(column, np.int64) for column in zip(*demand))
        places = Plan.of(cutting_patterns(sizes, pieces_of, -(-capacity // GRAIN)))
    bases = counts.groupBy("chunk").agg(F.map_from_entries(F.collect_list(F.struct("size", "base"))).alias("bases"))
    if counts.count() * 16 <= broadcast_bytes:
        bases = F.broadcast(bases)
    shared = spark.sparkContext.broadcast(places)

    @F.arrow_udf("struct<sequence:bigint,slot:bigint>")
    def place(size: pa.Array, rank: pa.Array) -> pa.Array:
        found = shared.value.place(size.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays([pa.array(column) for column in found], ["sequence", "slot"])

    def placed(some: DataFrame) -> DataFrame:
        rank = F.col("rank") + F.col("bases")[F.col("size")]
        return some.join(bases, "chunk").withColumn("place", place("size", rank)).select(
            F.col("id").alias(key), "start", "length", "doc_tokens", "tokens",
            F.col("place.sequence").alias("sequence_id"), F.col("place.slot").alias("slot"))

    inside = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    full = placed(pieces.where(F.col("length") == capacity)).withColumn("offset", F.lit(0).cast("long"))
    rest = placed(pieces.where(F.col("length") < capacity)).withColumn(
        "offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
    return full.unionByName(rest).drop("slot")
