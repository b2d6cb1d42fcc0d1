"""Token ids in length-delimited binary record files, with an offset index.

A record file is a sequence of frames. Each frame holds

- the payload's length (unsigned 64-bit, little-endian) and its checksum,
- the payload and its checksum.

Checksums are CRC-32 values, rotated and shifted by a constant, so that a
checksum over data that holds checksums stays useful. A payload is one
document: a flag for a present id, the bytes per token id, the number of ids,
the document id and the token ids. The index is a Parquet table with one row
per record, so readers can fetch records in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.bpe import pack_ids
from flowlens.llm.tokens import PieceEncoder
from flowlens.llm.workers import map_batches

END_OF_TEXT = 0
_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT = struct.Struct("<BBxxIq")
_MASK = 0xA282EAD8
READ_BYTES = 16_000_000


def masked_checksum(data: bytes) -> bytes:
    """The CRC-32 of ``data``, rotated right by 15 bits plus a constant."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack((((crc >> 15) | (crc << 17)) + _MASK) & 0xFFFFFFFF)


def frame(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join([length, masked_checksum(length), payload, masked_checksum(payload)])


def unframe(record: bytes) -> bytes:
    """The payload of one frame; raises if a checksum or the length is wrong."""
    length, payload = record[:8], record[12:-4]
    if record[8:12] != masked_checksum(length) or _LENGTH.unpack(length)[0] != len(payload) \
            or record[-4:] != masked_checksum(payload):
        raise ValueError("damaged record")
    return payload


_workers: dict[str, PieceEncoder] = {}


def _encoder(vocabulary: str) -> PieceEncoder:
    """An encoder for a tokenizer definition (JSON text); one per Python worker."""
    if vocabulary not in _workers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.encode_special_tokens = True
        _workers[vocabulary] = PieceEncoder(lambda texts: [
            coded.ids for coded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
    return _workers[vocabulary]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_records(docs: DataFrame, path: str, tokenizer: str | None = None,
                  id_column: str = "doc_id", end_token: int = END_OF_TEXT) -> None:
    """Encode all documents and write them in ascending id order to ``path``.

    ``path`` is a new folder on storage that all executors share, given as a
    URI (``file:``, ``hdfs:``, ``s3:``, ``gs:``) or plain path. Record files go
    to ``path/records``, the index to ``path/index``. Every task attempt
    writes a file of its own and the index names those of the attempts that
    counted, so lost executors leave at most unused files.

    Each document ends with ``end_token``; null and empty texts hold nothing
    else. Null ids come first; rows with equal ids are ordered by text.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    records = f"{path}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        store, folder = _store(records)
        store.create_dir(folder, recursive=True)
        offset = 0
        with store.open_output_stream(f"{folder}/{name}") as out:
            for batch in batches:
                for first, ids, counts in encoder.encode(batch.column(1)):
                    rows, at = [], 0
                    for doc_id, count in zip(batch.column(0).slice(first, len(counts)), counts):
                        data = _payload(doc_id.as_py(), ids[at:at + count], end_token)
                        at += count
                        rows.append(len(out_frame := frame(data)))
                        out.write(out_frame)
                    ends = offset + np.cumsum(rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part] * len(rows)), pa.array([name] * len(rows)),
                         pa.array(ends - rows), pa.array(rows), pa.array(counts + 1)],
                        names=["part", "file", "offset", "bytes", "n_tokens"])
                    offset = int(ends[-1])

    ordered = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col("text").alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id", "text")
    map_batches(
        ordered, write, "part bigint, file string, offset bigint, bytes bigint, n_tokens bigint"
    ).write.parquet(f"{path}/index")


def _store(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _payload(doc_id: int | None, ids: np.ndarray, end_token: int) -> bytes:
    ids = np.append(ids, np.uint32(end_token))
    width = 2 if ids.max() < 1 << 16 else 4
    head = _DOCUMENT.pack(doc_id is not None, width, len(ids), doc_id or 0)
    return head + ids.astype(f"<u{width}").tobytes()


def _document(payload: bytes) -> tuple[int | None, np.ndarray]:
    known, width, count, doc_id = _DOCUMENT.unpack_from(payload)
    ids = np.frombuffer(payload, dtype=f"<u{width}", count=count, offset=_DOCUMENT.size)
    return (doc_id if known else None), ids.astype("<u4")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index, with ``start``: the number of token ids before each record."""
    index = spark.read.parquet(f"{path}/index")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("file_tokens")).select(
        F.col("part").alias("of"), F.coalesce(F.sum("file_tokens").over(earlier), F.lit(0))
        .alias("before"))
    inside = Window.partitionBy("part").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return index.withColumn("within", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(
        files, F.col("part") == F.col("of")).select(
        "file", "offset", "bytes", "n_tokens", (F.col("before") + F.col("within")).alias("start"))


def read_records(index: DataFrame, path: str, id_column: str = "doc_id") -> DataFrame:
    """Read the records that ``index`` lists, in the order of its rows, and check them.

    Returns the document id, ``start`` and ``token_ids`` (little-endian
    unsigned 32-bit integers). Records that lie side by side are read at once.
    """
    records = f"{path}/records"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(records)
        for batch in batches:
            rows = batch.to_pydict()
            low, n = 0, batch.num_rows
            while low < n:
                high, size = low + 1, rows["bytes"][low]
                while high < n and rows["file"][high] == rows["file"][low] and size < READ_BYTES \
                        and rows["offset"][high] == rows["offset"][low] + size:
                    size += rows["bytes"][high]
                    high += 1
                base = rows["offset"][low]
                with store.open_input_file(f"{folder}/{rows['file'][low]}") as source:
                    data = source.read_at(size, base)
                found = [_document(unframe(data[at - base:at - base + length]))
                         for at, length in zip(rows["offset"][low:high], rows["bytes"][low:high])]
                ids = np.concatenate([ids for _, ids in found])
                counts = np.array([len(ids) for _, ids in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id for doc_id, _ in found], pa.int64()),
                     pa.array(rows["start"][low:high]), pack_ids(ids, counts)],
                    names=["id", "start", "token_ids"])
                low = high

    return map_batches(
        index.select("file", "offset", "bytes", "start"), read, "id bigint, start bigint, token_ids binary").withColumnRenamed("id", id_column)


def read_in_order(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """All records; each task reads stretches of files from front to back."""
    index = read_index(spark, path).sortWithinPartitions("file", "offset")
    return read_records(index, path, id_column)
