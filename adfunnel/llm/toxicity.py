"""Toxicity scoring with a gapped subsequence string kernel.

Insults are words, often disguised by inserted characters.  The kernel compares two
words by the four-symbol subsequences they share; every skipped symbol weighs a
match down, so ``idxiot`` stays close to ``idiot``.  A support vector machine is
trained in the space that Nyström's method spans with landmark words.  As the kernel
is a sum over subsequences, the trained machine folds into one weight per
subsequence, and scoring a text takes time linear in its length.

Where labelled texts hold phrases that are toxic though none of their words is, a second
machine is trained in the same way on pairs of neighbouring words, with subsequences that
cross from one word to the next.  A text's score is a logistic function of its most toxic
words and phrases.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.texts import sample_by_label, slices, text_bytes

DECAY = 0.6     # weight of a match for each symbol it skips
MAX_SKIP = 2    # symbols that a subsequence may skip in all
TOP_WORDS = 3   # most toxic words that decide on a text
CODE_BITS = 20  # subsequences are told apart by a hash of so many bits
GAPS = [(a, b, c) for a in range(MAX_SKIP + 1) for b in range(MAX_SKIP + 1 - a)
        for c in range(MAX_SKIP + 1 - a - b)]
DROPPED = 255


def _symbols() -> np.ndarray:
    """0 white space, 1-26 letters without case, 27 digits, 28-63 other; punctuation is dropped."""
    table = np.full(256, DROPPED, np.uint8)
    table[[32, *range(9, 14)]] = 0
    for first in (65, 97):
        table[first:first + 26] = np.arange(1, 27)
    table[48:58] = 27
    table[128:] = 28 + np.arange(128) % 36
    return table


SYMBOLS = _symbols()


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, each word led by a 0, and where each text starts.

    Single letters in a row, as in ``i d i o t``, are joined to one word.
    """
    blank, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    column = pc.binary_join_element_wise(blank, column.fill_null("").cast(pa.large_string()), blank, none)
    data, ends = text_bytes(column)
    symbols, starts = SYMBOLS[data], ends[:-1]

    def keep(wanted: np.ndarray) -> None:
        nonlocal symbols, starts
        wanted[starts] = True
        count = np.cumsum(wanted)
        symbols, starts = symbols[wanted], count[starts] - 1

    keep(symbols != DROPPED)
    blank = symbols == 0
    blank[1:] &= symbols[:-1] == 0
    keep(~blank)
    space = symbols == 0
    spelled = np.zeros(len(space), bool)
    spelled[2:-2] = space[2:-2] & space[:-4] & space[4:]
    keep(~spelled)
    return symbols, starts


def _size(length: np.ndarray) -> np.ndarray:
    """The kernel of a word of this length (its leading 0 included) with itself, nearly."""
    total = sum(np.maximum(length - 3 - sum(gaps), 0) * DECAY ** (2 * sum(gaps)) for gaps in GAPS)
    return np.sqrt(np.maximum(total, 1)).astype(np.float32)


def _subsequences(symbols: np.ndarray, part: np.ndarray, across: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each gap pattern: the code at each start and its weight.

    The weight is 0 unless the subsequence ends in the part it starts in, or with
    ``across`` in the next one.
    """
    wide = symbols.astype(np.uint32)
    first, second, third = (wide * np.uint32(odd) for odd in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))
    wide = wide * np.uint32(0x27D4EB2F)
    for a, b, c in GAPS:
        span = 3 + a + b + c
        count = max(len(wide) - span, 0)
        code = first[:count] + second[1 + a:1 + a + count]
        code += third[2 + a + b:2 + a + b + count]
        code += wide[span:]
        yield code >> np.uint32(32 - CODE_BITS), (part[:count] + across == part[span:]) * np.float32(DECAY ** (a + b + c))


@dataclass
class Machine:
    weights: np.ndarray  # by subsequence code
    bias: float

    def sums(self, symbols: np.ndarray, first: np.ndarray, across: bool = False) -> np.ndarray:
        """The weights of all subsequences in each word, or with ``across`` from each word to the next."""
        word = np.cumsum(symbols == 0, dtype=np.int32)
        total = np.zeros(len(symbols), np.float32)
        for code, weight in _subsequences(symbols, word, across):
            if across:
                # Few subsequences reach the next word, so only these are looked up.
                at = np.flatnonzero(weight)
                total[at] += self.weights[code[at]] * weight[at]
            else:
                total[:len(code)] += self.weights[code] * weight
        return np.add.reduceat(total, first)


def _top(score: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The highest scores of each text, -2 to 2, highest first."""
    top = np.full((texts, TOP_WORDS), -2.0)
    score = np.clip(score, -2, 2)
    seen = np.flatnonzero(score > -2)
    seen = seen[np.lexsort((-score[seen], text[seen]))]
    text = text[seen]
    rank = np.arange(len(seen)) - np.searchsorted(text, text)
    best = rank < TOP_WORDS
    top[text[best], rank[best]] = score[seen[best]]
    return top


@dataclass
class ToxicityModel:
    words: Machine
    phrases: Machine | None
    decision: np.ndarray  # of the top words' and phrases' scores, and a constant

    def top(self, column: pa.Array) -> np.ndarray:
        """The scores of each text's most toxic words and, if the model knows any, phrases."""
        symbols, starts = _words(column)
        first = np.flatnonzero(symbols == 0)
        if not len(first):
            return np.full((len(column), TOP_WORDS * (1 + (self.phrases is not None))), -2.0)
        length = np.diff(np.append(first, len(symbols)))
        text = np.searchsorted(starts, first, side="right") - 1
        score = self.words.sums(symbols, first) / _size(length) + self.words.bias
        found = [_top(np.where(length > 1, score, -2), text, len(column))]
        if self.phrases is not None:
            inside, across = self.phrases.sums(symbols, first), self.phrases.sums(symbols, first, across=True)
            pair = (inside + across)[:-1] + inside[1:]
            pair = pair / _size(length[:-1] + length[1:]) + self.phrases.bias
            pair = np.where((text[:-1] == text[1:]) & (length[:-1] > 1) & (length[1:] > 1), pair, -2)
            found.append(_top(pair, text[:-1], len(column)))
        return np.column_stack(found)

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.top(column) @ self.decision[:-1] + self.decision[-1])))


def _word_sets(text: pa.Array) -> pa.Array:
    """Each text's distinct words and pairs of neighbours as symbol strings, and a signature near copies share."""
    rows = []
    for at in range(len(text)):
        words = _words(text.slice(at, 1))[0].tobytes().split(b"\0")[1:]
        groups = [b"\0".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))]
        rows.append({"words": sorted({w for w in words if w}), "near": min(map(zlib.crc32, groups)),
                     "pairs": sorted({a + b"\0" + b for a, b in zip(words, words[1:]) if a and b})})
    return pa.array(rows, pa.struct([("words", pa.list_(pa.binary())), ("pairs", pa.list_(pa.binary())), ("near", pa.int64())]))


def _machine(examples: list[bytes], texts: np.ndarray, toxic: np.ndarray, landmarks: int) -> Machine:
    """Train on words or phrases, each as often as texts hold it.

    The landmarks are the first toxic examples and as many clean ones.
    """
    symbols = np.frombuffer(b"".join(b"\0" + w for w in examples), np.uint8)
    length = np.array([len(w) + 1 for w in examples])
    size = _size(length)
    part = np.repeat(np.arange(len(examples)), length)
    found = [(part[:len(code)][weight > 0], code[weight > 0], weight[weight > 0])
             for code, weight in _subsequences(symbols, part)]
    word, code, weight = (np.concatenate(part) for part in zip(*found))
    weight = weight / size[word]
    order = np.argsort(word, kind="stable")
    word, code, weight = word[order], code[order], weight[order]

    marks = np.concatenate([np.flatnonzero(toxic == side)[:landmarks // 2] for side in (True, False)])
    place = np.full(len(examples), -1)
    place[marks] = np.arange(len(marks))
    ours = place[word] >= 0
    codes, column = np.unique(code[ours], return_inverse=True)
    features = np.zeros((len(codes) + 1, len(marks)), np.float32)
    np.add.at(features, (column, place[word[ours]]), weight[ours])
    at = np.searchsorted(codes, code)
    at[(at == len(codes)) | (codes[np.minimum(at, len(codes) - 1)] != code)] = len(codes)
    near = np.zeros((len(examples), len(marks)))
    bounds = np.searchsorted(word, np.arange(0, len(examples) + 50, 50))
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high > low:
            part = word[low:high]
            start = np.flatnonzero(np.diff(part, prepend=-1))
            near[part[start]] = np.add.reduceat(features[at[low:high]] * weight[low:high, None], start)

    values, vectors = np.linalg.eigh(near[marks])
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    mapped = np.column_stack([near @ root, np.ones(len(examples))])
    side = np.where(toxic, 1.0, -1.0)
    cost = texts * np.where(toxic, 1 / texts[toxic].sum(), 1 / texts[~toxic].sum()) * 2000
    solved = np.zeros(mapped.shape[1])
    for _ in range(30):  # Newton's method for the squared hinge loss
        active = side * (mapped @ solved) < 1
        inside = mapped[active] * cost[active, None]
        after = np.linalg.solve(np.eye(len(solved)) + inside.T @ mapped[active], inside.T @ side[active])
        if np.allclose(after, solved, atol=1e-6):
            break
        solved = after
    weights = np.zeros(1 << CODE_BITS, np.float32)
    weights[codes] = features[:-1] @ (root @ solved[:-1])
    return Machine(weights, float(solved[-1]))


def _logistic(inputs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    solved = np.zeros(inputs.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ solved))
        slope = inputs.T @ (chance - toxic) + 0.01 * solved
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.01 * np.eye(len(solved))
        step = np.linalg.solve(bend, slope)
        solved -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return solved


def _examples(rows: DataFrame, sizes: dict[int, int], known: DataFrame | None, limit: int) -> tuple:
    """Words or phrases that mark toxic texts, and others that clean texts hold, with their texts.

    One counts as toxic if chance would hardly put it into so many toxic texts and so few
    clean ones for any of those that several texts share.  ``known`` holds toxic words; a
    phrase with one of them says nothing new.
    """
    found = rows.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    found = found.persist()
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    several = found.where(F.col("toxic") + F.col("clean") > 1).count()
    surprise = F.col("toxic") * F.log(share * (sizes[0] + sizes[1]) / sizes[1])
    marks = (share > 0.7) & (surprise > math.log(several + 2))
    toxic = found.where(marks)
    if known is not None:
        for side in (F.substring_index(F.col("text"), " ", 1), F.substring_index(F.col("text"), " ", -1)):
            toxic = (toxic.withColumn("text", F.regexp_replace(F.hex("word"), "^((?:..)*?)00", "$1 "))
                     .join(F.broadcast(known), side == F.col("insult"), "left_anti").drop("text"))
    toxic = toxic.orderBy(F.desc("toxic"), "word").limit(limit).toPandas()
    clean = found.where(~marks & (F.col("clean") > 0)).orderBy(F.xxhash64("word"), "word").limit(limit).toPandas()
    found.unpersist()
    return toxic, clean


def _trained(toxic, clean, landmarks: int) -> Machine:
    return _machine([bytes(w) for w in [*toxic["word"], *clean["word"]]],
                    np.concatenate([toxic["toxic"], np.ones(len(clean))]),
                    np.arange(len(toxic) + len(clean)) < len(toxic), landmarks)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                 label: str = "toxic", per_label: int = 2000, clean_words: int = 20_000,
                 landmarks: int = 256) -> ToxicityModel | None:
    """Learn from about ``per_label`` toxic and as many clean texts.

    ``labels`` names texts by ``key`` and marks them 1 or 0.  A word is an example of
    an insult when toxic texts hold it far more often than clean ones, and so is a pair of
    neighbouring words without an insult among them; near copies of a text count once.  At
    most ``clean_words`` examples of each kind, and as many others, train each machine.
    Without texts of both kinds, or without any such example, there is no model (None).
    """
    spark = docs.sparkSession
    chosen = sample_by_label(labels.where(F.col(label).isin(0, 1)).select(key, label), label, key, per_label)
    sample = (docs.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(chosen), key)
              .select(F.col(label).alias("toxic"), F.col(text).alias("text"),
                      F.arrow_udf(_word_sets, "struct<words:array<binary>,pairs:array<binary>,near:bigint>")(
                          F.col(text)).alias("set"))
              .dropDuplicates(["toxic", "set"]).withColumn("near", F.col("set.near"))
              .dropDuplicates(["toxic", "near"]).persist())
    try:
        sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
        if len(sizes) < 2:
            return None
        insults, others = _examples(sample.select("toxic", F.explode("set.words").alias("word")), sizes, None, clean_words)
        known = spark.createDataFrame([(bytes(w).hex().upper(),) for w in insults["word"]], "insult string")
        phrases, pairs = _examples(sample.select("toxic", F.explode("set.pairs").alias("word")), sizes, known, clean_words)
        if others.empty or (insults.empty and phrases.empty):
            return None
        words = _trained(insults, others, landmarks) if len(insults) else Machine(np.zeros(1 << CODE_BITS, np.float32), -2.0)
        model = ToxicityModel(words, _trained(phrases, pairs, landmarks) if len(phrases) and len(pairs) else None, np.zeros(1))
        shared = spark.sparkContext.broadcast(model)

        def top(text: pa.Array) -> pa.Array:
            return pa.array(list(shared.value.top(text)), pa.list_(pa.float64()))

        found = sample.select("toxic", F.arrow_udf(top, "array<double>")("text").alias("top")).toPandas()
    finally:
        sample.unpersist()
    found = found.sort_values("toxic", kind="stable")
    model.decision = _logistic(np.stack(list(found["top"])), found["toxic"].to_numpy(float))
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text",
                  score: str = "score", predicted: str = "predicted") -> DataFrame:
    """Add each whole text's toxicity between 0 and 1, and 1 or 0 for a score from 0.5 or below.

    Null and empty texts score as texts without a toxic word; without a model every
    score is 0.  Columns that have the names of the two results are replaced.
    """
    if model is None:
        return docs.withColumns({score: F.lit(0.0), predicted: F.lit(0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [shared.value.scores(part) for part in slices(batch)]
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    return (docs.withColumn(score, rate(F.col(text)))
            .withColumn(predicted, (F.col(score) >= 0.5).cast("int")))
