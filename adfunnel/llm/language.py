"""Language identification with a string kernel.

Two texts are alike when they share many n-grams.  The kernel counts the distinct
1-, 2- and 3-grams of symbols present in both texts, divided by the geometric mean
of how many each has.  A sample of labelled texts serves as landmarks (Nyström's
method), and one ridge regression per language over the landmark similarities gives
its score.  Scoring a batch is two matrix products: presence by landmarks, then
similarities by languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.texts import sample_by_label, slices, text_bytes

UNDETERMINED = "und"
CODES = (1 << 18) + (1 << 12) + (1 << 6)


def _symbols() -> np.ndarray:
    """Letters without case, everything else in ASCII as a space, other bytes apart."""
    table = np.zeros(256, np.int32)
    for first in (65, 97):
        table[first:first + 26] = np.arange(1, 27)
    table[128:] = 27 + np.arange(128) % 37
    return table


SYMBOLS = _symbols()


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the n-grams that start at each byte (a row for each n), and the offsets.

    An n-gram that would run over the end of its text has code -1.
    """
    data, ends = text_bytes(column)
    one = SYMBOLS[data]
    codes = np.full((3, len(one)), -1, np.int32)
    codes[0] = one + (1 << 18) + (1 << 12)
    codes[1, :-1] = (one[:-1] << 6 | one[1:]) + (1 << 18)
    codes[2, :-2] = one[:-2] << 12 | one[1:-1] << 6 | one[2:]
    last = ends[1:][np.diff(ends) > 0]
    codes[1:, last - 1] = -1
    codes[2, np.maximum(last - 2, 0)] = -1
    return codes, ends, data


@dataclass
class LanguageModel:
    languages: list[str]
    columns: np.ndarray    # n-gram code -> feature, or the number of features if unused
    landmarks: np.ndarray  # features x landmarks, scaled by the landmarks' sizes
    weights: np.ndarray    # landmarks x languages
    bias: np.ndarray

    def presence(self, column: pa.Array) -> np.ndarray:
        codes, ends, _ = _ngrams(column)
        width = len(self.landmarks) + 1
        row = np.repeat(np.arange(len(column)) * width, np.diff(ends))
        found = np.zeros(len(column) * width, np.float32)
        for line in codes:
            found[row + self.columns[line]] = 1
        return found.reshape(-1, width)[:, :-1]

    def similarities(self, presence: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(presence.sum(1, keepdims=True), 1))
        return presence @ self.landmarks / size

    def scores(self, column: pa.Array) -> np.ndarray:
        """For each text and language, a share of 1."""
        margin = self.similarities(self.presence(column)) @ self.weights + self.bias
        power = np.exp(4 * (margin - margin.max(1, keepdims=True)))
        return power / power.sum(1, keepdims=True)


def _distinct_ngrams(text: pa.Array) -> pa.Array:
    found = []
    for row in range(len(text)):
        codes = np.unique(_ngrams(text.slice(row, 1))[0])
        found.append(codes[codes >= 0])
    return pa.array(found, pa.list_(pa.int32()))


def fit_languages(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
                  per_language: int = 300, features: int = 4096, landmarks: int = 192,
                  ridge: float = 0.1) -> LanguageModel | None:
    """Learn from a sample of about ``per_language`` texts of each label.

    The executors reduce the sampled texts to their distinct n-grams, so the model is
    fitted on a bounded table however long the texts are.  Rows without text or label
    are passed over; without any usable row there is no model (None).
    """
    rows = (sample_by_label(labelled.where(F.col(text).rlike(r"\p{L}")), label, key, per_language)
            .select(F.col(label).cast("string").alias("label"), F.col(key).alias("at"),
                    F.arrow_udf(_distinct_ngrams, "array<int>")(F.col(text)).alias("codes")).toPandas())
    if rows.empty:
        return None
    rows = rows.sort_values(["at", "label"], kind="stable")
    languages = sorted(rows["label"].unique())
    counts = np.bincount(np.concatenate(list(rows["codes"])), minlength=CODES)
    kept = np.argsort(-counts, kind="stable")[:features]
    kept = kept[counts[kept] > 0]
    columns = np.full(CODES + 1, len(kept), np.int32)  # code -1 reads the last entry
    columns[kept] = np.arange(len(kept))
    presence = np.zeros((len(rows), len(kept) + 1), np.float32)
    for line, codes in zip(presence, rows["codes"]):
        line[columns[codes]] = 1
    presence = presence[:, :-1]
    spread = np.random.default_rng(0).permutation(len(rows))[:landmarks]
    marks = presence[spread]
    model = LanguageModel(languages, columns, np.ascontiguousarray(
        (marks / np.sqrt(np.maximum(marks.sum(1, keepdims=True), 1))).T),
        np.empty(0), np.zeros(len(languages), np.float32))
    near = model.similarities(presence).astype(np.float64)
    values, vectors = np.linalg.eigh(near[spread])
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    mapped = np.column_stack([near @ root, np.ones(len(rows))])
    target = np.where(rows["label"].to_numpy()[:, None] == np.array(languages), 1.0, -1.0)
    solved = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ target)
    model.weights = (root @ solved[:-1]).astype(np.float32)
    model.bias = solved[-1].astype(np.float32)
    return model


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text",
                  language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language of each whole text and its score between 0 and 1.

    A null text, one without a letter, and every text if there is no model get
    ``und`` and score 0.  Ties go to the language first in the alphabet.  Columns that
    have the names of the two results are replaced; all others stay.
    """
    if model is None:
        return docs.withColumns({language: F.lit(UNDETERMINED), score: F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            found = [model.scores(part) for part in slices(batch)]
            found = np.concatenate(found) if found else np.zeros((0, len(model.languages)))
            best = found.argmax(1)
            yield pa.StructArray.from_arrays(
                [pa.array(np.array(model.languages, object)[best], pa.string()),
                 pa.array(found.max(1).astype(np.float64))], ["language", "score"])

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", F.struct(has_letter.alias("letter"), predict(F.col(text)).alias("is")))
    return found.withColumns({
        language: F.when(F.col("_found.letter"), F.col("_found.is.language")).otherwise(UNDETERMINED),
        score: F.when(F.col("_found.letter"), F.col("_found.is.score")).otherwise(0.0),
    }).drop("_found")
