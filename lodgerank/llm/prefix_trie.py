"""Conversations as a trie: one node for each distinct beginning.

A node shows how many conversations share its turns, and what training on the
shared part once instead of every time would save.

Sums over subtrees are rolled up in bands of ``BAND`` turns.  Within a band each
node adds its values to its ancestors there, ``BAND`` rows at most.  The nodes at
which bands begin form a smaller trie, whose sums are found in the same way; they
then go to the band above.  A trie of depth d thus takes log(d) rounds, and no
round makes more than ``BAND`` rows of one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgerank.sources.files import new_work_dir

BAND = 8
#: Prefixes are told apart by the sum of turn digests times rising powers of this
#: odd number, modulo 2**128, so a long conversation can be summed in parts.
BASE, MODULUS = 0x2545F4914F6CDD1D9E3779B97F4A7C15, 1 << 128
#: Conversation ids joined into one string before they are hashed in order.
PIECE = 1000


def _digest(role: str, text: str) -> int:
    import xxhash

    role = role.encode()
    return xxhash.xxh3_128_intdigest(b"%d:%b%b" % (len(role), role, text.encode()))


def _prefixes(turns: DataFrame, path: str) -> DataFrame:
    """conv_id, depth, id (of the prefix that ends here) and words of every turn.

    Turns are sorted over all tasks.  A conversation that does not fit into one is
    summed where its parts lie; each part then moves on by what comes before it.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, conv, depth, prefix, power = TaskContext.get().partitionId(), None, 0, 0, 1
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conv:
                    conv, depth, prefix, power = conv_id, 0, 0, 1
                depth, power = depth + 1, power * BASE % MODULUS
                prefix = (prefix + _digest(role, text) * power) % MODULUS
                rows.append((part, conv, depth, prefix.to_bytes(16, "big"), len(text.encode().split()), False))
            yield _batch(rows, schema)
        if conv is not None:
            yield _batch([(part, conv, depth, prefix.to_bytes(16, "big"), 0, True)], schema)

    schema = "part int, conv_id bigint, depth bigint, id binary, words bigint, ends boolean"
    order = ["conv_id", "turn", "role", "text"]
    spread = ["conv_id", "turn", F.substring("role", 1, 20), F.substring("text", 1, 20)]  # in line with the order
    turns.repartitionByRange(*spread).sortWithinPartitions(*order).mapInArrow(number, schema).write.parquet(path)
    rows = turns.sparkSession.read.parquet(path)

    # For each task: the conversation at the end of the one before, its turns and prefix up to there.
    before, conv, depth, prefix = {}, None, 0, 0
    for end in rows.where("ends").orderBy("part").collect():
        if conv is not None:
            before[end.part] = conv, depth, prefix
        if end.conv_id != conv:
            conv, depth, prefix = end.conv_id, 0, 0
        prefix = (prefix + int.from_bytes(end.id, "big") * pow(BASE, depth, MODULUS)) % MODULUS
        depth += end.depth

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part, conv_id, depth, id_, words in zip(*(c.to_pylist() for c in batch.columns)):
                _, turns_before, prefix = before[part]
                prefix = (prefix + int.from_bytes(id_, "big") * pow(BASE, turns_before, MODULUS)) % MODULUS
                rows.append((conv_id, depth + turns_before, prefix.to_bytes(16, "big"), words))
            yield _batch(rows, "conv_id bigint, depth bigint, id binary, words bigint")

    rows = rows.where("not ends").drop("ends")
    starts = turns.sparkSession.createDataFrame([(p, b[0], True) for p, b in before.items()], "part int, conv_id bigint, goes_on boolean")
    rows = rows.join(F.broadcast(starts), ["part", "conv_id"], "left")
    moved = rows.where("goes_on").select("part", "conv_id", "depth", "id", "words")
    whole = rows.where("goes_on is null").select("conv_id", "depth", "id", "words")
    return whole.union(moved.mapInArrow(move, "conv_id bigint, depth bigint, id binary, words bigint"))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    fields = [(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def _with_paths(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes`` (conv_id, depth, ...) and their path: the prefixes from the top of
    their band, which ends the band above, down to themselves."""
    band = F.floor(F.col("depth") / BAND)
    ends_band = F.col("depth") % BAND == 0
    within = Window.partitionBy("conv_id", "band").orderBy("depth")
    paths = (
        rows.select("conv_id", "depth", "id", F.explode(F.when(ends_band, F.array(band - 1, band)).otherwise(F.array(band))).alias("band"))
        .withColumn("path", F.collect_list("id").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("depth") > F.col("band") * BAND)
        .select("conv_id", "depth", F.when(F.col("band") == 0, F.concat(F.array(_root()), "path")).otherwise(F.col("path")).alias("path"))
    )
    return nodes.join(paths, ["conv_id", "depth"])


def _root() -> Column:
    return F.lit(bytes(16))


def _subtree_sums(rows: DataFrame, nodes: DataFrame, deepest: int) -> DataFrame:
    """id, n_leaves and saved, each summed over the node's subtree, also for the root.
    ``nodes`` has conv_id, depth, id, path and each node's own n_leaves and saved."""
    measures = ["n_leaves", "saved"]
    total = [F.sum(c).alias(c) for c in measures]
    if deepest > BAND:
        ends_band = F.col("depth") % BAND == 0
        top = F.when(ends_band, F.col("id")).otherwise(F.col("path")[0])
        gathered = nodes.groupBy(top.alias("id")).agg(*total)
        higher = (F.col("depth") / BAND).cast("bigint").alias("depth")
        tops = nodes.where(ends_band).select("conv_id", higher, "id").join(gathered, "id")
        above = rows.where(ends_band).select("conv_id", higher, "id")
        done = _subtree_sums(above, _with_paths(above, tops), deepest // BAND)
        done = done.select("id", *[F.col(c).alias(f"{c}_below") for c in measures])
        nodes = nodes.join(done, "id", "left").select(
            "path", *[F.coalesce(f"{c}_below", c).alias(c) for c in measures]
        )
    counted = F.when(F.col("path")[0] == _root(), F.col("path")).otherwise(F.slice("path", 2, BAND))
    return nodes.select(F.explode(counted).alias("id"), *measures).groupBy("id").agg(*total)


def _id_digests(ends: DataFrame) -> DataFrame:
    """id and ends_sha256, the digest of its conv_ids in rising order, joined by commas."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, of = [], None
        for batch in batches:
            rows = []
            for id_, conv_id in zip(batch.column("id").to_pylist(), batch.column("conv_id").to_pylist()):
                if held and (id_ != of or len(held) == PIECE):
                    rows.append((of, held[0], ",".join(map(str, held))))
                    held = []
                of = id_
                held.append(conv_id)
            yield _batch(rows, pieces)
        if held:
            yield _batch([(of, held[0], ",".join(map(str, held)))], pieces)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, state = None, None
        for batch in batches:
            rows = []
            for id_, piece in zip(batch.column("id").to_pylist(), batch.column("piece").to_pylist()):
                if id_ == of:
                    state.update(b",")
                else:
                    if state:
                        rows.append((of, state.hexdigest()))
                    of, state = id_, hashlib.sha256()
                state.update(piece.encode())
            yield _batch(rows, "id binary, ends_sha256 string")
        if state:
            yield _batch([(of, state.hexdigest())], "id binary, ends_sha256 string")

    pieces, order = "id binary, least bigint, piece string", ["id", "conv_id"]
    joined = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, pieces)
    joined = joined.repartition("id").sortWithinPartitions("id", "least").select("id", "piece")
    return joined.mapInArrow(digest, "id binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns follow each other by ``turn``, null first; those with the same number by
    role and text.  Null roles and texts count as empty.  Rows without a conv_id
    are left out.  ``conversations`` (conv_id) adds conversations that may have no
    turns; they end at the root.

    One row per node, that is, per distinct sequence of first turns, the empty one
    included.  The conversations that begin with it are its members:

    * conv_id, the smallest member, and depth, the number of turns;
    * parent_conv_id, the parent's conv_id (null for the root);
    * n_convs members, n_children, and n_leaves, the nodes without children in
      the subtree (the node itself included);
    * saved_tokens: over the subtree, each node's members but one times the words
      of its last text;
    * ends_sha256: SHA-256 of the conv_ids of members that end here, rising and
      joined by commas.

    Without conversations there are no nodes.
    """
    spark, path = turns.sparkSession, new_work_dir(turns.sparkSession, "prefix-trie")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *filled)
    rows = written(_prefixes(turns, f"{path}/turns"), "prefixes")
    ends = rows.groupBy("conv_id").agg(F.max_by("id", "depth").alias("id"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        ends = ends.join(named, "conv_id", "full").select("conv_id", F.coalesce("id", _root()).alias("id"))
    ends = written(ends, "ends")
    least, members = ends.agg(F.min("conv_id"), F.count("conv_id")).first()
    root = spark.range(1 if members else 0).select(
        _root().alias("id"), F.lit(least).cast("bigint").alias("conv_id"), F.lit(0).cast("bigint").alias("depth"),
        F.lit(None).cast("binary").alias("parent"), F.lit(members).alias("n_convs"),
    )

    nodes = rows.groupBy("id").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words")
    )
    nodes = written(_with_paths(rows, nodes).withColumn("parent", F.element_at("path", -2)), "nodes")
    children = written(nodes.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children")), "children")
    own = nodes.join(children, "id", "left").select(
        "conv_id", "depth", "id", "path",
        F.col("n_children").isNull().cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(rows, own, deepest)

    nodes = nodes.select(root.columns).union(root)
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, "parent", "left")
        .join(children, "id", "left")
        .join(sums, "id", "left")
        .join(_id_digests(ends), "id", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
            F.coalesce("n_leaves", F.lit(1)).cast("bigint").alias("n_leaves"),
            F.coalesce("saved", F.lit(0)).cast("bigint").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
