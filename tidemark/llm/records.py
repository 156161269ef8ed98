"""Token ids in length-delimited binary record files, with an offset index for shuffled reads.

A record is framed as

    length of payload   8 bytes, little-endian
    masked CRC-32 of the length bytes   4 bytes
    payload   document id (8 bytes), bytes per token id (1 byte), token ids
    masked CRC-32 of the payload   4 bytes
    newline   1 byte

Checksums are rotated and offset ("masked"), so that a checksum stored inside
checked data stays safe. Files hold documents in ascending id order, in the
order of their part numbers. Spark itself writes and reads the files, so they
can lie in any storage that Spark reaches.
"""

from __future__ import annotations

import functools
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.tokens import Encoder
from tidemark.llm.worker_memory import give_back, giving_back

HEAD, KEY, CRC = "<QI", "<qB", "<I"
HEAD_BYTES, KEY_BYTES = struct.calcsize(HEAD), struct.calcsize(KEY)
FRAME_BYTES = HEAD_BYTES + struct.calcsize(CRC) + 1
TEXT_BYTES_PER_FILE = 8 << 20


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int, ids: np.ndarray) -> bytes:
    """One record without its newline."""
    payload = struct.pack(KEY, key, ids.dtype.itemsize) + ids.tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack(CRC, masked_crc(length)) + payload + struct.pack(CRC, masked_crc(payload))


def unframe(record: bytes | memoryview) -> tuple[int, np.ndarray]:
    """Document id and token ids of one record; ValueError if a checksum or the length is wrong."""
    length, crc = struct.unpack_from(HEAD, record)
    payload = record[HEAD_BYTES : HEAD_BYTES + length]
    if crc != masked_crc(record[:8]) or len(payload) != length:
        raise ValueError("damaged record length")
    if struct.unpack_from(CRC, record, HEAD_BYTES + length)[0] != masked_crc(payload):
        raise ValueError("damaged record payload")
    key, width = struct.unpack_from(KEY, payload)
    return key, np.frombuffer(payload, f"<u{width}", offset=KEY_BYTES)


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process."""
    return Encoder(path)


def write_records(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every whole text, append ``end_id``, and write ``path``/records and ``path``/index.

    A null or empty text is a record with just the end id. Rows that repeat an
    id stay separate records, side by side. Rows without an id are an error.
    Other columns are ignored. ``path`` must not exist.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    @giving_back
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], encode.dtype)
        for batch in batches:
            ids = encode.encode(t.as_py() for t in batch.column(1))
            records = [frame(key, np.concatenate((x, end))) for key, x in zip(batch.column(0).to_pylist(), ids)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.large_binary()).cast(pa.binary())], names=["value"])

    ordered = docs.repartitionByRange(1 + size // TEXT_BYTES_PER_FILE, "id").sortWithinPartitions("id")
    # The text writer puts a string's bytes as they are, and one newline after each.
    ordered.mapInArrow(rows, "value binary").select(F.col("value").cast("string")).write.text(f"{path}/records")
    _index(docs.sparkSession, path).write.parquet(f"{path}/index")


def _files(spark: SparkSession, path: str) -> DataFrame:
    part = F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("part")
    return spark.read.format("binaryFile").load(f"{path}/records").select(part, "content")


def _index(spark: SparkSession, path: str) -> DataFrame:
    """Where each record lies: part, offset, length, and the token ids before it in all files."""

    @giving_back
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # This worker may have written records before, and the files need the memory.
        encoder.cache_clear()
        give_back()
        for batch in batches:
            for part, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, at, tokens, found = memoryview(content.as_buffer()), 0, 0, []
                while at < len(data):
                    length, _ = struct.unpack_from(HEAD, data, at)
                    key, width = struct.unpack_from(KEY, data, at + HEAD_BYTES)
                    n = (length - KEY_BYTES) // width
                    found.append((key, part, at, length + FRAME_BYTES - 1, tokens, n))
                    at, tokens = at + length + FRAME_BYTES, tokens + n
                columns = zip(*found) if found else [()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list("abcdef"))

    schema = "id bigint, part bigint, offset bigint, length bigint, before bigint, n_tokens bigint"
    found = stored(_files(spark, path).mapInArrow(rows, schema), "record-places")
    files = found.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per file meets here, not one per document.
    bases = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    return found.join(bases, "part").select("id", "part", "offset", "length", (F.col("before") + F.col("base")).alias("start"), "n_tokens")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """(id, part, offset, length, start, n_tokens) per record; order it at random for a shuffled read."""
    return spark.read.parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str, index: DataFrame | None = None) -> DataFrame:
    """(id, start, ids) of the records that ``index`` lists, all by default; ``ids`` as little-endian 32-bit integers.

    ``index`` has rows of ``read_index``. Checksums are verified; a damaged
    record fails the read.
    """
    index = read_index(spark, path) if index is None else index
    places = index.groupBy("part").agg(F.collect_list(F.struct("offset", "length", "start")).alias("places"))
    records = _files(spark, path).join(places, "part").select("content", "places")

    @giving_back
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(*batch.columns):
                data, places = memoryview(content.as_buffer()), places.as_py()
                for at in range(0, len(places), 1000):
                    some = places[at : at + 1000]
                    found = [unframe(data[p["offset"] : p["offset"] + p["length"]]) for p in some]
                    columns = [
                        pa.array([key for key, _ in found], pa.int64()),
                        pa.array([p["start"] for p in some], pa.int64()),
                        pa.array([ids.astype("<u4").tobytes() for _, ids in found], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "ids"])

    return records.mapInArrow(rows, "id bigint, start bigint, ids binary")
