"""Token ids as length-delimited binary records, with an index to read them by.

A record is::

    uint64  length of the data in bytes
    uint32  masked CRC-32 of the length
    data    token ids, little endian: uint16 for vocabularies that fit, else uint32
    uint32  masked CRC-32 of the data

Checksums are masked (rotated, then shifted by a constant) because the CRC of
data that itself contains CRCs is weak. Files hold documents in ascending order
of their id. The index, a Parquet table, names each document's file and offset,
so a trainer can read records in any order. Files that the index does not name
were left by failed attempts and are ignored.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.arrays import file_store
from tidemark.llm.piece_encoder import encoder_of
from tidemark.llm.stages import column, id_type, map_texts, sized_batches, small_batches
from tidemark.sources.tables import join

HEADER_BYTES = 12
FRAME_BYTES = 16
MASK_DELTA = 0xA282EAD8


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return length + struct.pack("<I", masked_crc(length)) + data + struct.pack("<I", masked_crc(data))


def read_frame(stream) -> bytes:
    """The next record's data; raises ValueError if a checksum is wrong."""
    header = stream.read(HEADER_BYTES)
    if len(header) < HEADER_BYTES:
        raise ValueError("a record's header is cut off")
    length, crc = struct.unpack("<QI", header)
    if masked_crc(header[:8]) != crc:
        raise ValueError("a record's length is damaged")
    data, footer = stream.read(length), stream.read(4)
    if len(data) < length or len(footer) < 4 or struct.unpack("<I", footer)[0] != masked_crc(data):
        raise ValueError("a record's data is damaged")
    return data


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encodes every text, appends ``end_id``, writes record files and the
    index under ``folder``, and returns the index.

    The index has ``doc_id, part, file, offset, before`` (ids that precede the
    document in its file) ``, n_tokens`` and ``width`` (bytes per id). NULL
    texts count as empty ones and give a record of the end id alone. Rows with
    equal ids get a record each; NULL ids come first. An empty table gives an
    empty index. ``folder`` is any location that pyarrow's file systems reach
    from every executor.
    """
    width = 2 if max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    kind = f"<u{width}"
    files = join(folder, "records")
    key = id_type(docs, doc_id)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.bin"
        encoder = encoder_of(tokenizer_path)
        end = np.array([end_id], kind).tobytes()
        store, root = file_store(files)
        store.create_dir(root, recursive=True)
        offset = before = 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in sized_batches(batches):
                ids, counts = encoder.encode(batch.column("text"))
                ids, rows, first = ids.astype(kind), [], 0
                for count in counts.tolist():
                    record = frame(ids[first : first + count].tobytes() + end)
                    first += count
                    rows.append((part, name, offset, before, count + 1, width))
                    out.write(record)
                    offset += len(record)
                    before += count + 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), INDEX.values())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *INDEX])

    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = map_texts(ordered, encode, f"doc_id {key}, part int, file string, offset long, before long, n_tokens long, width int")
    index.write.parquet(join(folder, "index"))
    return docs.sparkSession.read.schema(index.schema).parquet(join(folder, "index"))


INDEX = {
    "part": pa.int32(), "file": pa.string(), "offset": pa.int64(), "before": pa.int64(), "n_tokens": pa.int64(), "width": pa.int32(),
}


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Reads the indexed records, checking each: the index's columns and
    ``data``, the ids as stored. Any subset or order of the index will do."""
    files = join(folder, "records")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(files)
        name, stream = None, None
        for batch in small_batches(batches):
            data = []
            for file, offset in zip(column(batch, "file"), column(batch, "offset")):
                if file != name:
                    if stream:
                        stream.close()
                    name, stream = file, store.open_input_file(f"{root}/{file}")
                if stream.tell() != offset:
                    stream.seek(offset)
                data.append(read_frame(stream))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "data"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{schema}, data binary")


def record_digests(index: DataFrame, folder: str) -> DataFrame:
    """One row per record as read back: ``doc_id, start`` (ids of all documents
    before it in the whole corpus) ``, n_tokens, ids_crc32`` (over the ids as
    little-endian uint32)."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = [np.frombuffer(d, f"<u{w}") for d, w in zip(column(batch, "data"), column(batch, "width"))]
            counts, sums = [len(i) for i in ids], [zlib.crc32(i.astype("<u4").tobytes()) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("before"), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "part", "before", "n_tokens", "ids_crc32"],
            )

    earlier = Window.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        index.groupBy(F.col("part").alias("p"))
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("p", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    )
    read = read_records(index, folder).mapInArrow(
        digest, f"doc_id {id_type(index)}, part int, before long, n_tokens long, ids_crc32 long"
    )
    return read.join(parts, F.col("part") == F.col("p")).select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
