"""Ranked lexical search: the highest-scoring texts for each of many queries, with exact scores.

The score is a whole-number form of BM25 over words.  Each task searches its own texts in
blocks by NRA ("no random access"): a block's postings of a word are sorted by their part of
the score, and all words of a query are read from the top down, a stretch at a time.  What
has been read gives every text a score that it surely has, and what could still follow gives
the score that it might reach.  Reading ends when no other text can reach the best ones any
more and their own scores, and with them all ties, are settled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.texts import LOWER_ALNUM, slices, staged, words

FIRST_STRETCH = 256        # postings of each word that are read first; each later stretch is four times as long
BLOCK_POSTINGS = 1 << 21   # postings that one block holds, about


@dataclass
class Queries:
    """Queries as numbers of words: ``terms[first[q]:first[q + 1]]``, each word once, with ``times``."""
    names: list
    vocabulary: pa.Array
    first: np.ndarray
    terms: np.ndarray
    times: np.ndarray


def _prepare(rows: list) -> Queries:
    flat, bounds = words(pa.array([r[1] for r in rows], pa.string()), LOWER_ALNUM)
    vocabulary = flat.unique()
    numbers = pc.index_in(flat, vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    width = max(len(vocabulary), 1)
    pairs, times = np.unique(np.repeat(np.arange(len(rows)), np.diff(bounds)) * width + numbers, return_counts=True)
    return Queries([r[0] for r in rows], vocabulary, np.searchsorted(pairs, np.arange(len(rows) + 1) * width),
                   pairs % width, times)


def _postings(column: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Each text's number of words, and how often it has which words of the queries."""
    flat, bounds = words(column, LOWER_ALNUM)
    number = pc.index_in(flat, vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    width = max(len(vocabulary), 1)
    pair = np.repeat(np.arange(len(column)), np.diff(bounds)) * width + number
    pair, times = np.unique(pair[number >= 0], return_counts=True)
    cuts = pa.array(np.searchsorted(pair, np.arange(len(column) + 1) * width).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds)), pa.ListArray.from_arrays(cuts, pa.array((pair % width).astype(np.int32))),
         pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32)))], ["words", "terms", "times"])


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first[i], first[i] + 1, ... of all ranges, one range after another."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class Block:
    """The postings of some texts, by word and from the highest part of the score down."""

    def __init__(self, ids: np.ndarray, texts: np.ndarray, terms: np.ndarray, parts: np.ndarray, n_terms: int):
        order = np.lexsort((-parts, terms))
        self.ids, self.texts, self.parts = ids, texts[order], parts[order]
        self.first = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the texts that may be among the best k, above 0 and not below ``least``."""
        first, size = self.first[terms], self.first[terms + 1] - self.first[terms]
        sure = np.zeros(len(self.ids), np.int64)
        texts, lists = np.empty(0, np.int64), np.empty(0, np.int64)
        start, stretch = 0, FIRST_STRETCH
        while True:
            # Read the next stretch of every list.
            count = np.clip(size - start, 0, stretch)
            read, of = _ranges(first + np.minimum(start, size), count), np.repeat(np.arange(len(terms)), count)
            np.add.at(sure, self.texts[read], self.parts[read] * times[of])
            texts, lists = np.concatenate([texts, self.texts[read]]), np.concatenate([lists, of])
            start, stretch = start + stretch, stretch * 4
            # What an unread posting of each list can add at most, and so what each text may still gain.
            more = size > start
            ahead = np.where(more, self.parts[np.where(more, first + start, 0)] * times, 0) if more.any() else None
            if ahead is None:
                gain, unseen = np.zeros(len(sure), np.int64), 0
            else:
                unseen = int(ahead.sum())
                gain = unseen - np.bincount(texts, ahead[lists], len(sure)).astype(np.int64)
            bar = least
            if len(sure) >= k:
                bar = max(bar, int(np.partition(sure, len(sure) - k)[len(sure) - k]))
            bar = max(bar, 1)
            hopeful = sure + gain >= bar
            if not gain[hopeful].any():
                return self.ids[hopeful], sure[hopeful]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Ids, lengths and postings of consecutive texts, as arrays of about BLOCK_POSTINGS postings."""
    held, size = [], 0
    for batch in batches:
        if len(batch):
            ids, lengths, terms, times = batch.columns
            held.append((ids.to_numpy(zero_copy_only=False), lengths.to_numpy(zero_copy_only=False),
                         pc.list_value_length(terms).to_numpy(zero_copy_only=False),
                         terms.flatten().to_numpy(), times.flatten().to_numpy()))
            size += len(held[-1][3])
        if size >= BLOCK_POSTINGS:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _search(docs: DataFrame, rows: list, name_type: str, k: int, key: str, text: str) -> DataFrame:
    spark = docs.sparkSession
    queries = _prepare(rows)
    shared = spark.sparkContext.broadcast(queries)

    @F.arrow_udf("struct<words:bigint,terms:array<int>,times:array<int>>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = shared.value.vocabulary
        for batch in batches:
            yield pa.concat_arrays([_postings(part, vocabulary) for part in slices(batch, 4 << 20, 4096)]
                                   or [_postings(batch, vocabulary)])

    index = staged(docs.select(F.col(key).cast("long").alias("id"), count(F.col(text)).alias("c"))
                   .select("id", "c.words", "c.terms", "c.times").where("words > 0"), "postings")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value.vocabulary), np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(held))
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], ["term", "texts"])

    n_texts, n_words = index.agg(F.count("*"), F.sum("words")).first()
    weight = np.zeros(len(queries.vocabulary), np.int64)
    for term, texts in (index.select("terms").mapInArrow(holders, "term long, texts long")
                        .groupBy("term").agg(F.sum("texts")).collect()):
        weight[term] = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * texts + 1)))
    weights = spark.sparkContext.broadcast(weight)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, weight = shared.value, weights.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(q.names)
        for ids, lengths, sizes, terms, times in _blocks(batches):
            texts = np.repeat(np.arange(len(ids)), sizes)
            longer = 100 - 75 + 75 * lengths.astype(np.int64) * n_texts // n_words
            times = times.astype(np.int64)
            parts = weight[terms] * (1_000_000_000 * times // (1000 * times + 8 * longer[texts]))
            block = Block(ids, texts, terms, parts, len(weight))
            for i, (old, scores) in enumerate(best):
                of = slice(q.first[i], q.first[i + 1])
                found, new = block.best(q.terms[of], q.times[of], k, int(scores[-1]) if len(scores) == k else 0)
                old, scores = np.concatenate([old, found]), np.concatenate([scores, new])
                order = np.lexsort((old, -scores))[:k]
                best[i] = old[order], scores[order]
        count = [len(ids) for ids, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), count)), pa.array(np.concatenate([np.empty(0, np.int64), *(b[0] for b in best)])),
             pa.array(np.concatenate([np.empty(0, np.int64), *(b[1] for b in best)]))], ["query", "id", "score"])

    found = index.mapInArrow(search, "query long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    names = spark.createDataFrame(list(enumerate(queries.names)), f"query long, name {name_type}")
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("name", "rank", "id", "score"))


def search(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text", pass_bytes: int = 32 << 20) -> DataFrame:
    """The k best texts for each query: the query's key, ``rank`` from 1, the text's key and its ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case; a
    repeated word of a query counts as often as it stands there.  Equal scores are ranked by
    the text's key, which must be an integer.  Texts without any of a query's words are not
    ranked, so a query may have fewer than k rows, or none, as with a null or empty one.
    Repeated query rows each count once; rows of texts with one key are texts of their own.

    Tasks hold the queries of one pass.  Queries with more than ``pass_bytes`` of text are
    searched for in several passes over the texts, with the same results.
    """
    spark = docs.sparkSession
    asked = queries.select(query_key, query_text).distinct()
    name_type = asked.schema[0].dataType.simpleString()
    size = asked.agg(F.sum(F.octet_length(query_text))).first()[0] or 0
    passes = max(1, math.ceil(size / pass_bytes))
    found = spark.createDataFrame([], f"name {name_type}, rank int, id long, score long")
    for number in range(passes if size else 0):
        rows = asked.where(F.pmod(F.xxhash64(query_key, query_text), F.lit(passes)) == number).collect()
        found = found.unionByName(_search(docs, sorted(rows, key=str), name_type, k, key, text))
    return found.select(F.col("name").alias(query_key), "rank", F.col("id").alias(key), "score")
