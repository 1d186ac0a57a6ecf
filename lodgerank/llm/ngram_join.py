"""Near-duplicate texts by a Jaccard join on word n-grams.

Two sets that overlap enough must share an n-gram among the first few of each,
in any order common to both.  The order here puts rare n-grams first, so those
prefixes seldom meet by chance.  Pairs that meet pass three filters before they
are compared: set sizes (length), what is left behind the shared n-gram
(position), and how differently the sets spread over 64 hash ranges (suffix),
which bounds how many n-grams they can share.  Each remaining pair is then
verified once on its texts.

Groups of near copies would make a pair for every two members.  Instead, each
n-gram first pairs its texts with one hub; only texts that no hub links are
paired among each other.  Texts joined by a hub are in one component already, so
no component is lost, and rows stay in proportion to the input.

A phrase that many texts share without being near copies must not pair them all.
Of two similar sets, the smaller holds a shared n-gram in an even shorter prefix,
which ends before the n-grams that texts of one pattern have in common, and only
postings of similar set sizes meet.

Links are counted afterwards.  All of them lie within components, so each
component's sets are dealt into blocks, and every two blocks are compared as a
whole by a matrix product; single pairs never become rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.llm.components import connected
from lodgerank.llm.words import mixed, returns_memory, split_words, text_slices, word_hashes
from lodgerank.sources.files import new_work_dir

#: Counters of the frequency sketch; it ranks n-grams and never drops one.
SKETCH = 1 << 22
SKETCH_SLICES = 64
SPREAD = 64
#: Sets and n-grams in one block of a component, about; n-grams multiplied at once.
BLOCK_SETS, BLOCK_GRAMS, COLUMNS = 1000, 2_000_000, 4096
#: Ids up to this number are broadcast (8 bytes each); more are joined by shuffle.
SMALL = 1_000_000
#: From here on, numbers stand for documents without a doc_id.
NO_ID = 1 << 61


def ngram_sets(text: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed word n-grams of each text, sorted, and where each
    text's begin.  A text with fewer than n words has one n-gram, all its words;
    a text without words has none."""
    words = split_words(text, lower=True)
    hashes, counts = word_hashes(words.values)[words.codes], np.diff(words.starts)
    left = np.repeat(words.starts[1:], counts) - np.arange(len(hashes))  # words from here to the text's end
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        part = np.append(hashes[k:], np.zeros(min(k, len(hashes)), np.uint64))
        grams = mixed(grams + np.where(left > k, part, np.uint64(k)) + np.uint64(0x9E3779B97F4A7C15))
    grams = grams[(left >= n) | (left == np.repeat(counts, counts))]  # full ones, and the first of each text
    ends = np.cumsum(np.where(counts > 0, np.maximum(counts - n + 1, 1), 0))
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
        grams[a:b].sort()
    owner = np.repeat(np.arange(len(counts)), np.diff(ends, prepend=0))
    fresh = np.append(True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]))[: len(grams)]
    return grams[fresh], np.append(0, np.cumsum(np.bincount(owner[fresh], minlength=len(counts)))).astype(np.int64)


def _summaries(docs: DataFrame, n: int) -> DataFrame:
    """For each document the size, a digest and the spread of its set; and for
    each task its n-gram counts, in slices of the sketch."""

    @returns_memory
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        sketch, digest = np.zeros(SKETCH, np.uint32), xxhash.xxh3_128_digest
        for batch in batches:
            for rows, text in text_slices(batch):
                grams, starts = ngram_sets(text, n)
                sketch += np.bincount(grams & np.uint64(SKETCH - 1), minlength=SKETCH).astype(np.uint32)
                owner = np.repeat(np.arange(len(text)), np.diff(starts))
                spread = np.bincount(
                    owner * SPREAD + (grams >> np.uint64(58)).astype(np.int64), minlength=SPREAD * len(text)
                ).astype("<u4")
                data, spread = grams.tobytes(), spread.reshape(-1, SPREAD)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("row_id"),
                        pa.array(np.diff(starts)),
                        pa.array([digest(data[a * 8 : b * 8]) for a, b in zip(starts, starts[1:])], pa.binary()),
                        pa.array([s.tobytes() for s in spread], pa.binary()),
                        pa.nulls(len(text), pa.int32()),
                    ],
                    names=names,
                )
        pack = zstandard.ZstdCompressor(level=1).compress
        parts = [pack(p.tobytes()) for p in np.split(sketch, SKETCH_SLICES)]
        none = pa.nulls(SKETCH_SLICES, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, pa.array(parts, pa.binary()), pa.nulls(SKETCH_SLICES, pa.binary()), pa.array(range(SKETCH_SLICES), pa.int32())],
            names=names,
        )

    names = ["row_id", "n", "digest", "spread", "slice"]
    return docs.select("row_id", "text").mapInArrow(
        summarise, "row_id bigint, n bigint, digest binary, spread binary, slice int"
    )


def _sketch(summaries: DataFrame) -> np.ndarray:
    """How often n-grams of each counter occur in the whole corpus."""

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total, unpack = np.zeros(SKETCH // SKETCH_SLICES, np.uint64), zstandard.ZstdDecompressor().decompress
        for part in table.column("digest"):
            total += np.frombuffer(unpack(part.as_py()), np.uint32)
        counts = np.minimum(total, 2**32 - 1).astype("<u4").tobytes()
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([counts], pa.binary())})

    slices = summaries.where("slice is not null").select("slice", "digest")
    rows = slices.groupBy("slice").applyInArrow(add, "slice int, counts binary").collect()  # 4 bytes a counter
    parts = {r["slice"]: np.frombuffer(r["counts"], "<u4") for r in rows}
    return np.concatenate([parts.get(k, np.zeros(SKETCH // SKETCH_SLICES, np.uint32)) for k in range(SKETCH_SLICES)])


def _prefixes(docs: DataFrame, sketch: np.ndarray, n: int, percent: int) -> DataFrame:
    """Each document's prefix: its rarest n-grams, as many as an overlap of
    ``percent`` cannot avoid."""
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    @returns_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            for rows, text in text_slices(batch):
                grams, starts = ngram_sets(text, n)
                sizes = np.diff(starts)
                keep = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
                often = counts[grams & np.uint64(SKETCH - 1)]
                rarest = [  # equally rare ones stay in the order of their hashes
                    grams[a:b][np.argsort(often[a:b], kind="stable")[:k]]
                    for a, b, k in zip(starts.tolist(), starts[1:].tolist(), keep.tolist())
                ]
                prefix = pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(keep)).astype(np.int32), pa.array(np.concatenate(rarest).view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row_id"), pa.array(sizes), prefix], names=["row_id", "n", "prefix"]
                )

    return docs.select("row_id", "text").mapInArrow(cut, "row_id bigint, n bigint, prefix array<bigint>")


def _links(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose texts are similar enough."""

    @returns_memory
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                (x, sx), (y, sy) = (ngram_sets(some.column(c).cast(pa.string()), n) for c in ("text_a", "text_b"))
                linked = []
                for k in range(some.num_rows):
                    p, q = x[sx[k] : sx[k + 1]], y[sy[k] : sy[k + 1]]
                    common = len(np.intersect1d(p, q, assume_unique=True))
                    linked.append(100 * common >= percent * (len(p) + len(q) - common))
                yield some.select(["a", "b"]).filter(pa.array(linked))

    of = lambda x: texts.select(F.col("row_id").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        verify, "a bigint, b bigint"
    )


def _alike(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The suffix filter: pairs whose sets spread alike over the hash ranges."""

    @returns_memory
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p, q = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").reshape(-1, SPREAD).astype(np.int64)
                for c in ("spread_a", "spread_b")
            )
            most, total = np.minimum(p, q).sum(1), p.sum(1) + q.sum(1)
            yield batch.select(["a", "b"]).filter(pa.array(100 * most >= percent * (total - most)))

    of = lambda x: sets.select(F.col("row_id").alias(x), F.col("spread").alias(f"spread_{x}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "spread_a", "spread_b").mapInArrow(
        bound, "a bigint, b bigint"
    )


def common_ngrams(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many n-grams each of the ``left`` sets shares with each of the ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, codes, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often[codes] > 1
    owner, codes = owner[shared], (np.cumsum(often > 1) - 1)[codes[shared]]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    common, total = np.zeros((len(left), len(right)), np.int64), int(codes[-1]) + 1 if len(codes) else 0
    for start in range(0, total, COLUMNS):
        a, b = np.searchsorted(codes, [start, start + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, total - start)), np.float32)
        has[owner[a:b], codes[a:b] - start] = 1
        common += (has[left] @ has[right].T).astype(np.int64)
    return common


def _link_counts(rows: DataFrame, classes: DataFrame, n: int, percent: int) -> DataFrame:
    """digest and links: how many documents of other sets link with each set.
    ``classes`` has digest, n, row_id, copies and component."""

    @returns_memory
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            for _, text in text_slices(batch):
                grams, starts = ngram_sets(text, n)
                data = [grams[a:b].tobytes() for a, b in zip(starts, starts[1:])]
                digests = [xxhash.xxh3_128_digest(d) for d in data]
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(data, pa.binary())], names=["digest", "grams"])

    def count(key: tuple, table: pa.Table) -> pa.Table:
        digests = table.column("digest").to_pylist()
        first = sorted({d: i for i, d in reversed(list(enumerate(digests)))}.values())  # a repeated doc_id repeats its sets
        table, (_, low, high) = table.take(first), [k.as_py() for k in key]
        sets = [np.frombuffer(g.as_buffer(), np.uint64) for g in table.column("grams")]
        sizes, copies, block = np.array([len(s) for s in sets]), *(table.column(c).to_numpy() for c in ("copies", "block"))
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        common = common_ngrams(sets, left, right)
        linked = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
        links = np.zeros(len(sets), np.int64)
        if low == high:
            np.fill_diagonal(linked, False)
        else:
            links[right] = copies[left] @ linked
        links[left] = linked @ copies[right]
        return pa.table({"digest": table.column("digest"), "links": pa.array(links)})

    sizes = classes.groupBy("component").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("grams"))
    blocks = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("grams") / BLOCK_GRAMS))
    sizes = sizes.where("sets > 1").select("component", blocks.alias("blocks"))
    grouped = classes.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("digest"), "blocks"))
    grouped = _written(rows.sparkSession, grouped.select("row_id", "digest", "copies", "component", "block", "blocks"), new_work_dir(rows.sparkSession, "linked-sets"))
    needed = grouped.select("row_id").distinct()
    needed = F.broadcast(needed) if needed.count() <= SMALL else needed
    sets = rows.join(needed, "row_id", "left_semi").select("text").mapInArrow(hashed, "digest binary, grams binary")
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    met = sets.join(grouped.drop("row_id"), "digest").withColumn("other", other)
    met = met.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "digest", "copies", "block", "grams")
    counted = met.groupBy("component", "low", "high").applyInArrow(count, "digest binary, links bigint")
    return counted.groupBy("digest").agg(F.sum("links").alias("links"))


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def _row_id() -> Column:
    """The doc_id, or a number made from the text where there is none."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.pmod(F.xxhash64("text"), F.lit(NO_ID)) + NO_ID).alias("row_id")


def similar_texts(docs: DataFrame, *, n: int = 5, percent: int = 80, count_links: bool = False) -> DataFrame:
    """Components of ``docs`` (doc_id, text) that near copies link.

    Words are lower-cased (A-Z).  Two documents link when their sets of word
    n-grams share at least ``percent`` of their union.  One row per document:
    doc_id, n_shingles (size of its set), class_id (smallest doc_id with the
    same set) and component_id (smallest doc_id that links reach).  Texts with
    fewer than ``n`` words form one n-gram; null texts and texts without words
    link with nothing.  Different texts under one doc_id count as versions of a
    document, and the links of each hold for it.  Documents without a doc_id
    take part and are null in the result, also as the smallest of a component
    that has no other.  No rows give no rows.

    ``count_links`` adds n_links, the number of other rows that each row's own
    text links with, equal sets included.
    """
    named = lambda c: F.when(F.col(c) < NO_ID, F.col(c))
    found = _components(docs, n, percent, count_links)
    return found.select(
        named("row_id").alias("doc_id"),
        "n_shingles",
        named("class_id").alias("class_id"),
        named("component_id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def _components(docs: DataFrame, n: int, percent: int, count_links: bool = False) -> DataFrame:
    """``similar_texts`` with the numbers of ``_row_id``."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "similar-texts")
    rows = docs.select(_row_id(), "text")
    summaries = _written(spark, _summaries(rows, n), f"{path}/sets")
    sets = summaries.where("row_id is not null").drop("slice")
    classes = sets.where("n > 0").groupBy("digest", "n").agg(F.min_by("spread", "row_id").alias("spread"), F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("copies"))
    classes = _written(spark, classes, f"{path}/classes")

    prefixes = _prefixes(rows, _sketch(summaries), n, percent)
    postings = prefixes.join(classes.select("row_id", "n"), ["row_id", "n"]).select("row_id", "n", F.posexplode("prefix").alias("at", "gram"))
    postings = _written(spark, postings, f"{path}/postings")
    me = F.struct("row_id", "n", "at")
    hubs = postings.groupBy("gram").agg(F.min(me).alias("hub"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    shared = postings.join(hubs, "gram").select("gram", "row_id", "n", "at", "hub")
    shared = _written(spark, shared, f"{path}/shared")

    def fits(n1: str, at1: str, n2: str, at2: str) -> Column:
        """Length and positional filter; an overlap of at least percent / (100 + percent) of both sizes is needed."""
        a, b = F.col(n1), F.col(n2)
        rest = F.least(a - F.col(at1), b - F.col(at2))
        return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * rest >= percent * (a + b))

    found, done = [], None
    for k in ("hubs", "others"):
        if k == "hubs":
            near = shared.where("row_id <> hub.row_id").where(fits("n", "at", "hub.n", "hub.at"))
            pairs = near.select(F.col("hub.row_id").alias("a"), F.col("row_id").alias("b"))
        else:
            group = found[0].groupBy("b").agg(F.min("a").alias("group")).withColumnRenamed("b", "row_id")
            grouped = shared.drop("hub").join(group, "row_id", "left").withColumn("group", F.coalesce("group", "row_id"))
            mixed_grams = grouped.groupBy("gram").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y")
            open_ = _written(spark, grouped.join(mixed_grams.select("gram"), "gram"), f"{path}/open")
            # Similar sizes lie in one band or in neighbouring ones; the bands are a little wider than they must be.
            band = F.floor(F.log("n") / math.log(100.1 / percent))
            smaller, larger = (
                open_.select("gram", band.alias("band"), *[F.col(c).alias(f"{c}_{s}") for c in ("row_id", "n", "at", "group")])
                for s in "ab"
            )
            smaller = smaller.where(fits("n_a", "at_a", "n_a", "at_a"))
            smaller = smaller.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
            near = smaller.join(larger, ["gram", "band"]).where("group_a <> group_b and (n_a, row_id_a) < (n_b, row_id_b)")
            near = near.where(fits("n_a", "at_a", "n_b", "at_b"))
            pairs = near.select(F.least("row_id_a", "row_id_b").alias("a"), F.greatest("row_id_a", "row_id_b").alias("b"))
            pairs = pairs.join(done, ["a", "b"], "left_anti")
        pairs = _written(spark, _alike(classes, pairs.distinct(), percent).distinct(), f"{path}/pairs-{k}")
        done = pairs
        needed = pairs.select(F.col("a").alias("row_id")).union(pairs.select("b")).distinct()
        needed = F.broadcast(needed) if needed.count() <= SMALL else needed
        texts = _written(spark, rows.join(needed, "row_id", "left_semi").distinct(), f"{path}/texts-{k}")
        found.append(_written(spark, _links(pairs, texts, n, percent), f"{path}/links-{k}"))

    parts = connected(found[0].union(found[1]))
    members = classes.select("digest", "n", "copies", F.col("row_id").alias("class_id")).join(
        parts.withColumnRenamed("id", "class_id"), "class_id", "left"
    )
    n_links = []
    if count_links:
        whole = members.select("digest", "n", "copies", F.col("class_id").alias("row_id"), F.coalesce("component", "class_id").alias("component"))
        counts = _written(spark, _link_counts(rows, whole, n, percent), f"{path}/counts")
        members = members.join(counts, "digest", "left")
        n_links = [F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links")]
    return sets.join(members, ["digest", "n"], "left").select(
        "row_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("class_id", "row_id").alias("class_id"),
        F.coalesce("component", "class_id", "row_id").alias("component_id"),
        *n_links,
    )


def without_near_copies(docs: DataFrame, *, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, with all its columns, less all but the smallest doc_id of each
    component; a document without a doc_id stays only if the whole component has
    none.  Rows that repeat both doc_id and text are kept or dropped together."""
    dropped = _components(docs, n, percent).where("row_id <> component_id").select("row_id").distinct()
    dropped = _written(docs.sparkSession, dropped, new_work_dir(docs.sparkSession, "near-copies"))
    dropped = F.broadcast(dropped) if dropped.count() <= SMALL else dropped
    return docs.select(_row_id(), F.struct("*").alias("document")).join(dropped, "row_id", "left_anti").select("document.*")
