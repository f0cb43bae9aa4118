"""Token sequences as length-delimited binary records with an offset index.

A record file is a run of frames, one for each document:

    u64 payload length | u32 masked CRC-32 of those 8 bytes | payload | u32 masked CRC-32 of the payload

all little-endian. The mask (rotate right by 15 bits, add 0xA282EAD8) keeps a
checksum of data that itself holds checksums sound. A payload is one byte for
the width of an id (2 or 4 bytes), one byte that tells whether the document has
a key, the key as i64, then the ids.

Files hold documents in ascending key order, one range of keys each. The index,
a Parquet table beside them, says where each document's frame lies, so a
shuffled epoch can seek. Files are named by task attempt, and the index lists
only those of attempts that ended well: a lost executor or a repeated task
leaves at most an unlisted file behind.

A null text is an empty sequence that holds the end id alone; a null key sorts
first; repeated rows are all written; an empty table gives an empty index.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.llm.subwords import open_encoder
from moodlens.llm.words import slices_by_bytes

BATCH_BYTES = 4_000_000
HEAD, KEY = struct.Struct("<QI"), struct.Struct("<BBq")
INDEX = "doc_id long, shard int, file string, offset long, n_tokens long"


def masked(data: bytes) -> int:
    x = zlib.crc32(data)
    return (((x >> 15) | (x << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload))))


def payloads(stream) -> Iterator[bytes]:
    """The payloads of a record file in order; a damaged or cut-off file raises ValueError."""
    while head := stream.read(HEAD.size):
        if len(head) < HEAD.size or masked(head[:8]) != HEAD.unpack(head)[1]:
            raise ValueError("damaged record length")
        size = HEAD.unpack(head)[0]
        body = stream.read(size + 4)
        if len(body) != size + 4 or masked(body[:size]) != int.from_bytes(body[size:], "little"):
            raise ValueError("damaged record")
        yield body[:size]


def pack(key: int | None, width: int, ids: bytes) -> bytes:
    return KEY.pack(width, key is not None, key or 0) + ids


def unpack(payload: bytes) -> tuple[int | None, np.ndarray]:
    """A payload's key and ids."""
    width, keyed, key = KEY.unpack_from(payload)
    return key if keyed else None, np.frombuffer(payload, f"<u{width}", offset=KEY.size)


def write_records(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Encode every text, append `end_id`, write record files below `folder` and return their index.

    `folder` must be new and reachable from every executor, by a path or a URI
    that pyarrow.fs opens. `vocabulary` is a tokenizers `.json` file.
    """
    # Equal keys are told apart by their texts, so that no range grows beyond its share.
    ranged = (docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text"),
                          F.xxhash64(docs[text]).alias("tie"))
              .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, file, out, at = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.records", None, 0
        encoder = open_encoder(vocabulary)
        width = 2 if max(len(encoder.bytes) - 1, end_id) < 1 << 16 else 4
        for part in slices_by_bytes(batches, "text", BATCH_BYTES):
            out = out or open_output(folder, file)
            ids, per_row = encoder.rows(part.column(1))
            raw, ends = ids.astype(f"<u{width}").tobytes(), (np.cumsum(per_row) * width).tolist()
            end, offsets, lo = end_id.to_bytes(width, "little"), [], 0
            for doc_id, hi in zip(part.column(0).to_pylist(), ends):
                offsets.append(at)
                record = frame(pack(doc_id, width, raw[lo:hi] + end))
                at, lo = at + out.write(record), hi
            n = part.num_rows
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.full(n, shard, np.int32)), pa.array([file] * n, pa.string()),
                 pa.array(offsets, pa.int64()), pa.array(per_row + 1)], names=["doc_id", "shard", "file", "offset", "n_tokens"])
        if out:
            out.close()

    index = f"{folder}/index"
    ranged.mapInArrow(write, INDEX).write.parquet(index)
    return docs.sparkSession.read.schema(INDEX).parquet(index)


def open_output(folder: str, file: str):
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    return store.open_output_stream(f"{path}/{file}", buffer_size=1 << 20)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """What the record files hold: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    ids_crc32 is the CRC-32 of a document's ids as unsigned 32-bit integers.
    Each file is read as a stream by a task of its own.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    # One row for each file: a running sum over them is small enough for one task.
    files = index.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n")).withColumn(
        "start", F.sum("n").over(Window.orderBy("shard")) - F.col("n"))
    n = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_stream(f"{path}/{file}", buffer_size=1 << 20) as stream:
                    rows = []
                    for payload in payloads(stream):
                        key, ids = unpack(payload)
                        rows.append((key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield _table(rows)
                            rows = []
                    yield _table(rows)

    return files.repartition(n, "shard").select("file", "start").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])
