"""Training sequences filled with lexically related documents.

Every seed document asks a BM25 inverted index for its nearest unused
neighbours, which fill the rest of its window; the document that no longer fits
is cut there, and its remainder opens and seeds the next window.

The index is sharded.  Documents are range-partitioned by a min-hash signature
of their ids, so related ones meet in a task, and a task indexes them shard by
shard: memory stays bounded and no signature, however common, is too large.
Inverse document frequencies and the mean length cover the whole corpus; they
are one number per vocabulary entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgerank.llm.tokens import id_type, text_encoder
from lodgerank.llm.words import mixed, ranges, returns_memory, text_slices
from lodgerank.sources.files import new_work_dir

#: Ids in one shard of the index; a longer document makes its own shard.
SHARD_IDS = 1 << 18
K1, B = 1.2, 0.75

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
)


def encode_with_signature(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """doc_id, ids (of the tokenizer's ``id_type``), and a signature that related
    texts tend to share: two min-hashes of single ids above one of neighbouring
    pairs."""

    @returns_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, single = text_encoder(tokenizer, end_id), [np.zeros(0, np.uint64)] * 2
        for batch in batches:
            for rows, text in text_slices(batch):
                ids, starts = encoder.texts(text)
                pair = (ids.astype(np.uint64) << np.uint64(32)) + np.append(ids[1:], ids[:1])
                pair *= np.uint64(0x9E3779B97F4A7C15)  # its high bits depend on both ids
                if (top := int(ids.max())) >= len(single[0]):
                    every = np.arange(2 * top, dtype=np.uint64)
                    single = [mixed(every + np.uint64(k << 32)) for k in (1, 2)]
                lows = [
                    np.minimum.reduceat(h, starts[:-1]) >> np.uint64(43) for h in (single[0][ids], single[1][ids], pair)
                ]
                signature = ((lows[0] << np.uint64(42)) | (lows[1] << np.uint64(21)) | lows[2]).astype(np.int64)
                data = pa.Array.from_buffers(
                    pa.binary(), len(text), [None, pa.py_buffer((starts * ids.itemsize).astype(np.int32)), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), data, pa.array(signature)], names=["doc_id", "ids", "signature"]
                )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id bigint, ids binary, signature bigint")


def corpus_weights(tokens: DataFrame, unit: str) -> tuple[np.ndarray, float]:
    """Each id's inverse document frequency over all documents, 0 for ids in
    half of them or more, and the mean length.  At most one row per vocabulary
    entry reaches the driver."""

    @returns_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder.cache_clear()  # all texts are encoded by now
        found = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch.column("ids"):
                ids = np.frombuffer(value.as_buffer(), unit)
                top = int(ids.max()) + 1
                if top > len(found):
                    found = np.append(found, np.zeros(top - len(found), np.int64))
                    last = np.zeros(top, np.int64)
                at = np.arange(len(ids))
                last[ids] = at  # each id is counted where it stands last
                found[ids[last[ids] == at]] += 1
        present = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(found[present])], names=["id", "n"])

    frequency = tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total, mean = tokens.agg(F.count(F.lit(1)), F.avg(F.octet_length("ids") / np.dtype(unit).itemsize)).first()
    idf = np.zeros(int(frequency["id"].max()) + 1 if len(frequency) else 1)
    n = frequency["n"].to_numpy()
    idf[frequency["id"].to_numpy()] = np.maximum(0, np.log((total - n + 0.5) / (n + 0.5)))
    return idf, float(mean or 1)


class Shard:
    """An inverted index of some documents with BM25 weights."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean: float) -> None:
        lengths = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs)), lengths)
        ids = np.concatenate(docs).astype(np.int64)
        weighty = idf[ids] > 0  # the others add nothing to a score
        keys, tf = np.unique(ids[weighty] * len(docs) + owner[weighty], return_counts=True)
        term, self.owner = np.divmod(keys, len(docs))
        norm = K1 * (1 - B + B * lengths[self.owner] / mean)
        self.weight = idf[term] * tf * (K1 + 1) / (tf + norm)
        self.first = np.searchsorted(term, np.arange(len(idf) + 1))
        self.unused = np.ones(len(docs), bool)

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """How well each document matches the distinct ids of a query."""
        terms = np.unique(ids)
        at = ranges(self.first[terms], self.first[terms + 1] - self.first[terms])
        return np.bincount(self.owner[at], self.weight[at], len(self.unused))

    def take(self, scores: np.ndarray | None) -> int:
        """The best unused document, the first of equals; from now on it is used."""
        best = int(np.argmax(self.unused if scores is None else np.where(self.unused, scores, -1)))
        self.unused[best] = False
        return best


def sequences_of(
    shards: Iterator[list[tuple[int | None, np.ndarray]]], length: int, idf: np.ndarray, mean: float
) -> Iterator[tuple]:
    """Pieces (doc_id, start, ids, document's length, sequence, offset) that fill
    windows of ``length``.  The last window is cut at powers of two, so that it
    needs no padding either."""
    sequence, filled, opened, seed = 0, 0, [], None
    for docs in shards:
        shard = Shard([ids for _, ids in docs], idf, mean)
        scores = shard.scores(seed) if filled else None
        for _ in docs:
            doc_id, ids = docs[shard.take(scores)]
            at, opens = 0, not filled
            while at < len(ids):
                take = min(length - filled, len(ids) - at)
                opened.append((doc_id, at, ids[at : at + take], len(ids), sequence, filled))
                at, filled = at + take, filled + take
                if filled == length:
                    yield from opened
                    sequence, filled, opened, opens = sequence + 1, 0, [], True
            if not filled:
                scores = None
            elif opens:
                seed, scores = ids, shard.scores(ids)
    powers = [1 << k for k in reversed(range(filled.bit_length())) if filled >> k & 1]
    at, room = 0, powers.pop(0) if powers else 0
    for doc_id, start, ids, size, _, _ in opened:
        done = 0
        while done < len(ids):
            take = min(room - at, len(ids) - done)
            yield doc_id, start + done, ids[done : done + take], size, sequence, at
            done, at = done + take, at + take
            if at == room and powers:
                sequence, at, room = sequence + 1, 0, powers.pop(0)


def pack_related(docs: DataFrame, tokenizer: str, *, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``length`` ids.

    One row per piece: doc_id, start (ids of its document before it), length,
    doc_tokens, sequence_id, offset (there) and ids (little-endian unsigned
    32-bit).  Every id of every document lies in exactly one piece.  Sequences
    hold ``length`` ids; only the last few of a task are shorter, each a power
    of two.  A null text is an empty one (just ``end_id``); null and repeated
    doc_ids are documents of their own; no rows give no pieces.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "packing-tokens")
    encode_with_signature(docs, tokenizer, end_id).write.parquet(path)
    tokens = spark.read.parquet(path)
    unit = id_type(Tokenizer.from_file(tokenizer))
    idf, mean = corpus_weights(tokens, unit)

    @returns_memory
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shards() -> Iterator[list]:
            held, size = [], 0
            for batch in batches:
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                    held.append((doc_id, np.frombuffer(ids.as_py(), unit)))
                    size += len(held[-1][1])
                    if size >= SHARD_IDS:
                        yield held
                        held, size = [], 0
            if held:
                yield held

        base, out = TaskContext.get().partitionId() << 40, []
        for doc_id, start, ids, size, sequence, offset in sequences_of(shards(), length, idf, mean):
            out.append((doc_id, start, len(ids), size, base + sequence, offset, ids.astype("<u4").tobytes()))
            if len(out) == 2000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    kinds = [pa.int64()] * 6 + [pa.binary()]
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    order = ["signature", "doc_id", F.crc32("ids")]
    return tokens.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids").mapInArrow(pack, PIECE_SCHEMA)
