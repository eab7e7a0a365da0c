"""Files of token ids in document order, compressed and checked.

The documents are sorted by id and cut into segments of whole documents.  A
segment is self-contained binary data:

    magic "TIDS", version, bytes of the frequency table, documents, blocks, end id (6 x uint32)
    document ids (int64 each) and a byte for each: 1 if it has one
    ids in each document (uint32 each)
    ids, coded bytes and CRC-32 of the ids of each block (3 x uint32 each)
    how often each id occurs in the segment (see ``coder.Frequencies``)
    the coded blocks

All numbers are little-endian.  Blocks are coded by ``coder`` and reset
independently, so a damaged one is found by its checksum and spoils no other.
Segments are stored as rows of Parquet files, whose writer commits only whole
output and works on any file system that Spark knows.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidebook.llm import coder
from tidebook.llm.tokens import ID_BYTES, encoder

END_ID = 1
SEGMENT_IDS = 1 << 22    # a segment is closed once it has this many ids
_MAGIC, _VERSION = b"TIDS", 3
_HEAD = "<4s5I"


def write_segment(doc_ids: list[int | None], counts: list[int], ids: np.ndarray, end_id: int) -> bytes:
    """Documents' ids, one after another, as a segment."""
    frequencies, places = coder.Frequencies.count(ids)
    id_table, cuts = frequencies.to_bytes(), range(coder.BLOCK_IDS, len(ids), coder.BLOCK_IDS)
    blocks, coded = np.split(ids, cuts), coder.encode(np.split(places, cuts), frequencies)
    table = [(len(b), len(c), crc32(b.astype("<u4").tobytes())) for b, c in zip(blocks, coded)]
    return b"".join([
        struct.pack(_HEAD, _MAGIC, _VERSION, len(id_table), len(doc_ids), len(blocks), end_id),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(), bytes(d is not None for d in doc_ids),
        np.array(counts, "<u4").tobytes(), np.array(table, "<u4").tobytes(), id_table, *coded])


def read_segment(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, the number of ids of each, and all ids; fails on damaged data."""
    magic, version, table_bytes, docs, blocks, _ = struct.unpack_from(_HEAD, data)
    if (magic, version) != (_MAGIC, _VERSION):
        raise ValueError("not a segment of token ids, or of another version")
    at = struct.calcsize(_HEAD)

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(data, kind, n, at)
        at += part.nbytes
        return part

    doc_ids, known, counts = take("<i8", docs), take("u1", docs), take("<u4", docs)
    table = take("<u4", 3 * blocks).reshape(-1, 3)
    frequencies = coder.Frequencies.from_bytes(take("u1", table_bytes).tobytes())
    ends = at + np.cumsum(table[:, 1], dtype=np.int64)
    coded = [data[end - size:end] for end, size in zip(ends.tolist(), table[:, 1].tolist())]
    found = coder.decode(coded, table[:, 0].tolist(), frequencies)
    for number, (block, check) in enumerate(zip(found, table[:, 2])):
        if crc32(block.astype("<u4").tobytes()) != check:
            raise ValueError(f"block {number} of a segment is damaged")
    return [d if k else None for d, k in zip(doc_ids.tolist(), known)], counts, np.concatenate(found)


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids in ascending doc_id order.

    ``tokenizer`` is the content of a tokenizers JSON file; no special tokens
    are added, and ``end_id`` follows each document.  A null text is empty.
    Rows without doc_id come first; repeated rows stay repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(tokenizer) as encode:
            yield from segments(batches, encode)

    def segments(batches: Iterator[pa.RecordBatch], encode: Callable) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(ID_BYTES, "little")
        part, number, doc_ids, counts, held, size = TaskContext.get().partitionId(), 0, [], [], [], 0

        def segment() -> pa.RecordBatch:
            data = write_segment(doc_ids, counts, np.frombuffer(b"".join(held), "<u4"), end_id)
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([number]), pa.array([size]), pa.array([data], pa.binary())],
                ["part", "segment", "ids", "data"])

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                ids = encode(text.as_py()) + end
                doc_ids.append(doc_id.as_py())
                counts.append(len(ids) // ID_BYTES)
                held.append(ids)
                size += counts[-1]
                if size >= SEGMENT_IDS:
                    yield segment()
                    number, doc_ids, counts, held, size = number + 1, [], [], [], 0
        if doc_ids:
            yield segment()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, "part long, segment long, ids long, data binary")
     .write.option("compression", "none").parquet(folder))


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, data in zip(*batch.columns):
                doc_ids, counts, ids = read_segment(data.as_py())
                ends = np.cumsum(counts, dtype=np.int64)
                offsets = pa.array(np.concatenate([[0], ends * ID_BYTES]).astype(np.int32))
                values = pa.BinaryArray.from_buffers(
                    pa.binary(), len(counts), [None, offsets.buffers()[1], pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(before.as_py() + ends - counts),
                     pa.array(counts.astype(np.int64)), values], ["doc_id", "start", "n_tokens", "ids"])

    stored = spark.read.parquet(folder)
    parts = stored.groupBy("part").agg(F.sum("ids").alias("ids"))
    segments = stored.select("part", "segment", "ids")
    # Offsets within a part, then of the parts: both tables have a row per few million ids.
    above = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(above), F.lit(0)).alias("part_start"))
    starts = (segments.withColumn("start", F.coalesce(F.sum("ids").over(within), F.lit(0)))
              .join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("start")).alias("before")))
    return (stored.join(starts, ["part", "segment"]).select("before", "data")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))
