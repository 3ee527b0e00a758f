"""Helpers shared by the text operators: byte views of Arrow columns, samples, staging."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.session import fresh_folder


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one text after another, and their offsets.

    A null counts as an empty text.
    """
    column = column.fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, width)[column.offset:column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    if data is None or ends[0] == ends[-1]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def slices(column: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 512) -> Iterator[pa.Array]:
    """Consecutive parts of a string column of at most so many bytes and rows.

    A longer text is a part of its own, so working memory follows the longest text.
    """
    _, ends = text_bytes(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), start + max_rows, len(column))
        yield column.slice(start, stop - start)
        start = stop


def strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The string column that holds these bytes between these offsets."""
    return pa.LargeStringArray.from_buffers(
        len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))


def fold(key: Column, modulus: int) -> Column:
    """A reproducible fold number of a row: CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % modulus


def sample_by_label(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each non-null label, picked by a hash of the key.

    The expected size is bounded by ``per_label`` times the number of labels, and
    the pick does not depend on how the rows are partitioned.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    spot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_003)) / 1_000_003
    return rows.where(spot < share[F.col(label)])


def staged(rows: DataFrame, label: str) -> DataFrame:
    """Write rows below the shared checkpoint folder and return them as read back.

    Later steps then start from files that outlive a lost executor.
    """
    spark = rows.sparkSession
    path = fresh_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _lower() -> bytes:
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    return bytes(table)


LOWER = _lower()  # bytes with A-Z in lower case
# As LOWER, with every other ASCII character but letters and digits as a space.
LOWER_ALNUM = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in LOWER)


def words(column: pa.Array, table: bytes = LOWER) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and where each text's words start and end.

    Bytes are first replaced by ``table``; ASCII white space then parts the words.
    """
    data, ends = text_bytes(column)
    split = pc.ascii_split_whitespace(strings(np.frombuffer(table, np.uint8)[data], ends))
    flat, bounds = split.flatten(), split.offsets.to_numpy().astype(np.int64)
    filled = pc.greater(pc.binary_length(flat), 0)
    count = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return flat.filter(filled), count[bounds]
