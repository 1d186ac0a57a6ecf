"""Near copies by SimHash fingerprints that differ in a few bits.

Fingerprints are found by a generalised pigeonhole principle.  Bits are grouped
into disjoint parts, each with a threshold of its own, so that any two
fingerprints within ``bits`` differences differ by no more than the threshold in
at least one part.  Bits that tend to agree go into the same part, and dynamic
programming picks the parts and thresholds with the fewest expected candidates,
estimated from the fingerprints themselves.  Fingerprints that meet in a part are
then compared whole.

Where too many meet, as in a large group of near copies, the rest of their bits
is divided again, so a task never compares more than ``MEETING`` at once, and
nothing is left out.  Links are passed on as the edges of a tree, never as all
pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.llm.components import connected
from lodgerank.llm.words import mixed, text_slices
from lodgerank.sources.files import new_work_dir

BITS = 64
#: Bits that are never separated; small enough to count each of their values.
GROUP = 8
#: Fingerprints compared with each other in one place, at most.
MEETING = 4096
#: Hashes whose bits are counted at once.
HASHES = 1 << 17


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """Bit i is set if it is in more than half of the hashes of the text's word
    n-grams; 0 without words."""
    import xxhash

    text = b" ".join(text.lower().split())
    if not text:
        return 0
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(text)]
    if len(ends) < words:
        starts, ends = [0], [len(text)]
    else:
        starts, ends = starts[: len(ends) - words + 1], ends[words - 1 :]
    view, digest = memoryview(text), xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    for k in range(0, len(ends), HASHES):
        spans = zip(starts[k : k + HASHES], ends[k : k + HASHES])
        hashes = np.array([digest(view[a:b], seed) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, words: int = 3, seed: int = 42) -> DataFrame:
    """doc_id and fingerprint (64 bits as a bigint) of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in text_slices(batch):
                found = [fingerprint(t, words, seed) for t in text.cast(pa.binary()).to_pylist()]
                signed = pa.array(np.array(found, np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), signed], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(sign, "doc_id bigint, fingerprint bigint")


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint64).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _summed(distinct: DataFrame, counts_of) -> np.ndarray:
    """The sum of ``counts_of(fingerprints)``, a small matrix, over all tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = counts_of(batch.column("fingerprint").to_numpy())
                total = part if total is None else total + part
        if total is not None:
            at = pa.array(range(total.size), pa.int32())
            yield pa.RecordBatch.from_arrays([at, pa.array(total.ravel().astype(np.int64))], names=["at", "n"])

    parts = distinct.select("fingerprint").mapInArrow(count, "at int, n bigint")
    rows = parts.groupBy("at").agg(F.sum("n").alias("n")).orderBy("at").collect()
    return np.array([r["n"] for r in rows], float)


def grouped_bits(agreeing: np.ndarray, total: int) -> np.ndarray:
    """All bits in an order that puts correlated ones next to each other, as rows
    of ``GROUP``.  ``agreeing[i, j]`` counts fingerprints with both bits set."""
    set_ = agreeing.diagonal() / total
    spread = np.sqrt(np.maximum(set_ * (1 - set_), 1e-12))
    related = np.abs(agreeing / total - np.outer(set_, set_)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    while left:
        group = [max(left, key=lambda b: related[b, left].sum())]
        left.remove(group[0])
        while len(group) < GROUP:
            group.append(max(left, key=lambda b: related[b, group].sum()))
            left.remove(group[-1])
        groups.append(group)
    return np.array(groups)


def chosen_parts(values: np.ndarray, bits: int, total: int) -> list[tuple[list[int], int]]:
    """The cheapest parts (numbers of neighbouring groups, threshold).

    ``values[g, v]`` counts fingerprints with value v in group g.  A pair within
    ``bits`` is sure to meet if the thresholds, each plus one, add up to ``bits``
    plus one; groups may stay out.
    """
    differing = np.bitwise_count(np.arange(1 << GROUP, dtype=np.uint8))
    every = np.arange(1 << GROUP)
    spread = []  # chance that two fingerprints differ by 0, 1, ... bits in a group
    for p in values / total:
        same = np.array([p @ p[every ^ x] for x in every])
        spread.append(np.bincount(differing, same))
    best: dict[tuple[int, int], tuple[float, list]] = {(0, bits + 1): (0.0, [])}
    for at in range(len(spread)):
        for left in range(bits + 2):
            if (at, left) not in best:
                continue
            cost, parts = best[at, left]
            steps, together = [(at + 1, left, cost, parts)], np.ones(1)
            for end in range(at + 1, len(spread) + 1):
                together = np.convolve(together, spread[end - 1])
                for threshold in range(left):
                    met = total * together[: threshold + 1].sum() / 2
                    keys = sum(comb(GROUP * (end - at) // 2, k) for k in range(threshold + 1))
                    price = cost + total * (met + 20 * keys)  # moving a key costs about as much as 20 comparisons
                    steps.append((end, left - threshold - 1, price, [*parts, (list(range(at, end)), threshold)]))
            for end, rest, price, parts in steps:
                if price < best.get((end, rest), (np.inf,))[0]:
                    best[end, rest] = price, parts
    return best[len(spread), 0][1]


def _mask(bits) -> np.uint64:
    return np.uint64(sum(1 << int(b) for b in bits))


def _meetings(distinct: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """Keys under which fingerprints meet, and the bits that a key leaves free.

    Two values that differ in up to t bits become equal once each loses the bits
    that only it has set, so a threshold of t takes all keys with up to t set
    bits cleared."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column("fingerprint").to_numpy().view(np.uint64)
            for part, threshold in parts:
                mask = _mask(part)
                for k in range(threshold + 1):
                    for cleared in combinations(part, k):
                        gone = _mask(cleared)
                        some = whole[whole & gone == gone]
                        key = mixed((some & mask & ~gone) ^ mixed(np.array([mask]))[0])
                        yield _keyed(np.full(len(some), ~mask), key, some)

    return distinct.select("fingerprint").mapInArrow(keys, "free bigint, key bigint, fingerprint bigint")


def _keyed(free: np.ndarray, key: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(c.view(np.int64)) for c in (free, key, whole)]
    return pa.RecordBatch.from_arrays(columns, names=["free", "key", "fingerprint"])


def _divided(meetings: DataFrame, bits: int) -> DataFrame:
    """Meetings split by their free bits: these form ``bits`` + 1 blocks, one of
    which is equal for any two fingerprints that may link."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            free, key, whole = (batch.column(c).to_numpy().view(np.uint64) for c in ("free", "key", "fingerprint"))
            for mask in np.unique(free):
                here = free == mask
                places = [b for b in range(BITS) if int(mask) >> b & 1]
                for k in range(bits + 1):
                    block = _mask(places[k :: bits + 1])
                    new = mixed(mixed(key[here] + np.uint64(k + 1)) ^ (whole[here] & block))
                    yield _keyed(np.full(len(new), mask & ~block), new, whole[here])

    return meetings.mapInArrow(split, "free bigint, key bigint, fingerprint bigint")


def linked_tree(group: np.ndarray, whole: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that join what is linked within each group.  ``group`` is sorted; only
    neighbours 1, 2, ... places apart in the same group are compared."""
    root, at, apart = np.arange(len(whole)), np.arange(len(whole)), 1
    while len(at := at[at < len(whole) - apart]):
        at = at[group[at] == group[at + apart]]
        near = at[np.bitwise_count(whole[at] ^ whole[at + apart]) <= bits]
        a, b = root[near], root[near + apart]
        while len(a := a[(unlike := a != b)]):  # hang the larger root below the smaller one
            b = b[unlike]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
        apart += 1
    below = np.flatnonzero(root != np.arange(len(whole)))
    return whole[root[below]], whole[below]


def _links(meetings: DataFrame, bits: int) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, whole = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            key = np.append(key, batch.column("key").to_numpy())
            whole = np.append(whole, batch.column("fingerprint").to_numpy().view(np.uint64))
            last = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last group may go on
            yield tree(key[:last], whole[:last])
            key, whole = key[last:], whole[last:]
        yield tree(key, whole)

    def tree(key: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
        pairs = [pa.array(x.view(np.int64)) for x in linked_tree(key, whole, bits)]
        return pa.RecordBatch.from_arrays(pairs, names=["a", "b"])

    return meetings.repartition("key").sortWithinPartitions("key").select("key", "fingerprint").mapInArrow(
        compare, "a bigint, b bigint"
    )


def near_copies(docs: DataFrame, *, words: int = 3, bits: int = 3, seed: int = 42) -> DataFrame:
    """Components of ``docs`` (doc_id, text) whose fingerprints differ in ``bits``
    bits at most.

    Texts are lower-cased (A-Z).  A fingerprint has a bit set if more than half of
    the text's word n-grams have it in their XXH64 hash, repeats included.  Texts
    with fewer than ``words`` words form one n-gram; null texts and texts without
    words have fingerprint zero and link like any other.

    One row per document: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id that links reach.  Documents without a
    doc_id take part; component_id is null if all of a component lack one.  No
    rows give no rows.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "simhash")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    signed = written(fingerprints(docs, words=words, seed=seed), "documents")
    distinct = written(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    total = distinct.count()
    links = spark.createDataFrame([], "a bigint, b bigint")
    if total > 1:
        agreeing = _summed(distinct, lambda f: (b := _bits(f).astype(np.float32)).T @ b).reshape(BITS, BITS)
        groups = grouped_bits(agreeing, total)
        weights = 1 << np.arange(GROUP)

        def values(f: np.ndarray) -> np.ndarray:
            found = _bits(f)[:, groups.ravel()].reshape(len(f), -1, GROUP) @ weights
            return np.stack([np.bincount(v, minlength=1 << GROUP) for v in found.T])

        parts = chosen_parts(_summed(distinct, values).reshape(-1, 1 << GROUP), bits, total)
        parts = [(groups[part].ravel().tolist(), threshold) for part, threshold in parts]
        meetings, found, k = written(_meetings(distinct, parts), "meetings-0"), [], 0
        while True:
            crowds = meetings.where("free <> 0").groupBy("key").count().where(F.col("count") > MEETING).select("key")
            crowds = written(crowds, f"crowds-{k}")
            few = meetings.join(crowds, "key", "left_anti")
            found.append(written(_links(few, bits), f"links-{k}"))
            if crowds.isEmpty():
                break
            k += 1
            meetings = written(_divided(meetings.join(crowds, "key", "left_semi").select(meetings.columns), bits), f"meetings-{k}")
        for more in found:
            links = links.union(more)
    reached = connected(links).withColumnRenamed("id", "fingerprint")
    reached = distinct.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    reached = written(reached, "components")
    least = reached.groupBy("component").agg(F.min("least").alias("component_id"))
    named = reached.join(least, "component").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
