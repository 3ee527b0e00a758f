"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A seek table at the end of
each bundle gives the frames' sizes, and an index table maps every record to its bundle,
frame and offset inside the frame, so one record costs one frame to read.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.texts import staged
from adfunnel.session import fresh_folder

# Numbers of the seekable Zstandard format.
SKIPPABLE_FRAME, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 1 << 20
LEAST_REVISIT = 100  # bytes of payload from which a repeat is written as a revisit
INDEX = "record string, bundle string, frame int, offset bigint, length bigint"
RECORD = ("record string, record_type string, refers_to string, uri string, payload binary, "
          "payload_bytes bigint, payload_digest string")


def _record(row: dict, date: str) -> bytes:
    uri = quote(row["uri"] or "", safe="%/:=&?~#+!$,;'@()*[]")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + row["payload"]
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:record:{quote(row['record'] or '', safe='')}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha256:{row['digest']}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <urn:record:{quote(row['refers_to'], safe='')}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, key: str = "page_id", uri: str = "url",
                   payload: str = "html", date: str | None = None) -> DataFrame:
    """Write a record for each row and return the index of the records.

    Of the rows with equal payloads of 100 bytes or more, the one with the smallest key is
    a response and the others are revisits that refer to it; all others are responses.  A
    null payload is empty, and rows that share the smallest key are all responses.
    ``folder`` lies on storage that all executors share, by default below
    ``spark.checkpoint.dir``.  Each attempt of a task writes a bundle of its own; the index
    names those of the attempts that counted.
    """
    folder = folder or fresh_folder(pages.sparkSession, "archives")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(key).alias("key"), F.col(uri).cast("string").alias("uri"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    repeated = staged(rows.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows"), "repeated-payloads")
    rows = rows.join(repeated, "digest", "left").select(
        F.col("key").cast("string").alias("record"), "uri", "payload", "digest", "size",
        F.when(F.coalesce(F.col("key") != F.col("first"), F.col("first").isNotNull()),
               F.col("first").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{folder}/bundle-{task.partitionId():06d}-{task.taskAttemptId()}.warc.zst"
        store, path = fs.FileSystem.from_uri(name)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        packer, frames, held, size = zstandard.ZstdCompressor(), [], [], 0
        with store.open_output_stream(path, compression=None) as file:

            def close_frame() -> None:
                data = packer.compress(b"".join(held))
                frames.append((len(data), size))
                file.write(data)

            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    record = _record(row, date)
                    if held and size + len(record) > FRAME_BYTES:
                        close_frame()
                        held, size = [], 0
                    index.append((row["record"], name, len(frames), size, len(record)))
                    held.append(record)
                    size += len(record)
                if index:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*index), (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                        ["record", "bundle", "frame", "offset", "length"])
            if held:
                close_frame()
            table = b"".join(struct.pack("<II", *frame) for frame in frames)
            table += struct.pack("<IBI", len(frames), 0, SEEKABLE)
            file.write(struct.pack("<II", SKIPPABLE_FRAME, len(table)) + table)

    return staged(rows.mapInArrow(write, INDEX), "archive-index")


def _seek_table(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """Where each frame of a bundle starts and its size, compressed and not."""
    end = file.size()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file does not end in a seek table")
    file.seek(end - 9 - 8 * count)
    starts, at = [], 0
    for size, whole in struct.iter_unpack("<II", file.read(8 * count)):
        starts.append((at, size, whole))
        at += size
    return starts


def _parsed(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_type": fields["WARC-Type"], "uri": fields["WARC-Target-URI"],
        "refers_to": fields["WARC-Refers-To"][len("<urn:record:"):-1] if revisit else None,
        "payload": None if revisit else payload, "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2],
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
    }


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that these rows of an index name, each frame once.

    Revisits have no payload of their own; its length and digest come from their headers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(x, {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}[t])
                            for x, t in (column.split() for column in RECORD.split(", "))])
        opened = loaded = file = None
        for batch in batches:
            rows, size = [], 0
            for at in batch.to_pylist():
                if at["bundle"] != opened:
                    opened, loaded = at["bundle"], None
                    store, path = fs.FileSystem.from_uri(opened)
                    file = store.open_input_file(path)
                    frames = _seek_table(file)
                if at["frame"] != loaded:
                    loaded = at["frame"]
                    start, length, whole = frames[loaded]
                    file.seek(start)
                    frame = zstandard.ZstdDecompressor().decompress(file.read(length), max_output_size=whole)
                rows.append({"record": at["record"]} | _parsed(frame[at["offset"]:at["offset"] + at["length"]]))
                size += at["length"]
                if size > 8 * FRAME_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    # A set number of partitions: the index is far smaller than the records it stands for.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.repartition(tasks, "bundle").sortWithinPartitions("bundle", "frame", "offset").mapInArrow(read, RECORD))
