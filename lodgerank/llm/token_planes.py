"""Token ids of a corpus in a compact binary layout, written and read by Spark.

Consecutive documents form segments of whole documents.  The ids of a segment
are cut into blocks of a fixed number of ids; each block is transposed into
byte planes (all lowest bytes, then all second bytes, ...) or bit planes, whose
even content zstandard packs far better than mixed ids.  A segment's row holds
the packed planes in one binary value, the index of where each plane ends, and
``first``, the number of ids before it in its part.

    PATH/segments  part, first, unit_bits, doc_ids, lengths, plane_ends, planes
    PATH/parts     part, start: the number of ids before each part

Both are Parquet tables, so any file system that Spark reaches can hold them,
a lost executor only repeats its own part, and a reader needs one part at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgerank.llm.tokens import text_encoder
from lodgerank.llm.words import text_slices

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 18
SEGMENT_SCHEMA = (
    "part int, first bigint, unit_bits int, doc_ids array<bigint>, lengths array<bigint>, "
    "plane_ends array<int>, planes binary"
)


def shuffle_planes(ids: np.ndarray, unit_bits: int) -> list[bytes]:
    """The planes of one block: four of bytes (``unit_bits`` 8) or 32 of bits (1)."""
    rows = np.frombuffer(ids.astype("<u4").tobytes(), np.uint8).reshape(-1, 4)
    if unit_bits == 1:
        rows = np.unpackbits(rows, axis=1, bitorder="little")
        return [np.packbits(plane).tobytes() for plane in rows.T]
    return [plane.tobytes() for plane in rows.T]


def join_planes(planes: list[bytes], count: int, unit_bits: int) -> np.ndarray:
    """The ``count`` ids of a block from its planes."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if unit_bits == 1:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=count).T, axis=1, bitorder="little")
    else:
        rows = rows.T
    return np.ascontiguousarray(rows).view("<u4").ravel()


def pack_ids(ids: np.ndarray, unit_bits: int = 8, level: int = 1) -> tuple[list[int], bytes]:
    """Where each packed plane ends, and all packed planes of ``ids``."""
    pack = zstandard.ZstdCompressor(level=level).compress
    packed = [
        pack(plane)
        for at in range(0, len(ids), BLOCK_IDS)
        for plane in shuffle_planes(ids[at : at + BLOCK_IDS], unit_bits)
    ]
    return np.cumsum([len(p) for p in packed]).tolist(), b"".join(packed)


def unpack_ids(count: int, ends: list[int], planes: bytes, unit_bits: int) -> np.ndarray:
    """The ids that ``pack_ids`` packed."""
    unpack = zstandard.ZstdDecompressor().decompress
    plain = [unpack(planes[a:b]) for a, b in zip([0, *ends], ends)]
    each = 32 // unit_bits
    blocks = [
        join_planes(plain[k * each : (k + 1) * each], min(BLOCK_IDS, count - k * BLOCK_IDS), unit_bits)
        for k in range(len(plain) // each)
    ]
    return np.concatenate(blocks) if blocks else np.zeros(0, np.uint32)


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, *, end_id: int = 1, unit_bits: int = 8, level: int = 1
) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text) under ``path`` in
    ascending doc_id order, replacing what is there.

    A null text is an empty one: just ``end_id``.  Null doc_ids come first; rows
    that share a doc_id are kept, ordered by their text.  No rows give empty
    tables.  Other columns are ignored.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = text_encoder(tokenizer, end_id), TaskContext.get().partitionId(), 0
        names, lengths, held, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            ends, planes = pack_ids(np.concatenate(held), unit_bits, level)
            row = {
                "part": part,
                "first": first,
                "unit_bits": unit_bits,
                "doc_ids": names,
                "lengths": lengths,
                "plane_ends": ends,
                "planes": planes,
            }
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for rows, text in text_slices(batch):
                ids, starts = encoder.texts(text)
                doc_ids, at = rows.column("doc_id").to_pylist(), 0
                while at < len(doc_ids):
                    room = starts[at] + max(1, SEGMENT_IDS - size)
                    to = max(at + 1, int(np.searchsorted(starts, room, "right")) - 1)
                    held.append(ids[starts[at] : starts[to]])
                    names += doc_ids[at:to]
                    lengths += np.diff(starts[at : to + 1]).tolist()
                    size, at = size + len(held[-1]), to
                    if size >= SEGMENT_IDS * 3 // 4:
                        yield segment()
                        names, lengths, held, size, first = [], [], [], 0, first + size
        if held:
            yield segment()

    arrow = pa.schema(
        [
            ("part", pa.int32()),
            ("first", pa.int64()),
            ("unit_bits", pa.int32()),
            ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())),
            ("plane_ends", pa.list_(pa.int32())),
            ("planes", pa.binary()),
        ]
    )
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    tie = F.xxhash64("text")  # many rows with one doc_id still spread over ranges
    ordered = rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.mode("overwrite").option("compression", "none").parquet(
        f"{path}/segments"
    )
    size = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)
    parts = docs.sparkSession.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum(size).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).write.mode(
        "overwrite"
    ).parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents written under ``path``: doc_id, start (ids of all documents
    before it), n_tokens, and ids as little-endian unsigned 32-bit integers
    (``numpy.frombuffer(ids, "<u4")``)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack_ids(int(ends[-1]), row["plane_ends"], row["planes"], row["unit_bits"])
                offsets = pa.py_buffer(np.append(0, ends * 4).astype(np.int32))
                texts = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + ends - lengths), pa.array(lengths), texts],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    segments, parts = spark.read.parquet(f"{path}/segments"), spark.read.parquet(f"{path}/parts")
    return (
        segments.join(parts, "part")
        .withColumn("before", F.col("start") + F.col("first"))
        .mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
    )
