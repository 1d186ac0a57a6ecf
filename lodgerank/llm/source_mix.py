"""Mixing sources to target weights with a splitting tree, in DataFrame terms.

Each source's documents form one stream in a keyed random order, cut into
blocks of equal length.  A source's target fixes how many blocks it gives:
whole passes over the stream, then its first part.  A binary tree deals all
blocks to the output shards: at every node a keyed random half goes left, so
each source's share of a shard follows the multivariate hypergeometric law,
no block is drawn twice and the totals are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks that the whole corpus is cut into, about.
BLOCKS = 1024
#: Parts of a source's stream that are summed on their own.
STRETCHES = 1024
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add each source's target to ``sizes`` (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and share
    the total size in proportion.  A target stops at ``most`` times its source's
    size and the rest is shared again.  With the sources ordered by limit over
    weight, the ones that reach their limit are the first few, which gives the
    final share per weight without repeating.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row for each source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    table = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    below = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(below), F.lit(0.0))
    table = table.withColumn("share", left / F.sum("weight").over(onwards))
    fits = F.col("share") * F.col("weight") <= F.col("limit")
    level = F.min_by(F.when(fits, F.col("share")), F.when(fits, F.col("limit") / F.col("weight"))).over(everything)
    return table.withColumn("target", F.least(F.col("limit"), F.col("weight") * level)).drop("limit", "share")


def deal_blocks(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """The shard of every block: source and ``dealt``, an array by block number.
    ``sources`` has source and blocks, the number that it gives."""
    nodes = sources.where("blocks > 0").select(
        "source", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("node")
    )
    for level in range(shards.bit_length() - 1):
        node = Window.partitionBy("node")
        order = node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "block"), F.col("source"), "block")
        odd = F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(2))  # which half takes an odd block
        left = F.floor((F.count(F.lit(1)).over(node) + odd) / 2)
        nodes = nodes.withColumn("node", F.col("node") * 2 + (F.row_number().over(order) > left).cast("int"))
    return nodes.groupBy("source").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("block", "node"))), lambda x: x["node"]).alias("dealt")
    )


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _key(source: str) -> Column:
    """A name for every source, the null one too."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def plan_mix(
    docs: DataFrame,
    *,
    weights: tuple[float, ...] = (5, 2, 1),
    most: float = 3,
    shards: int = 8,
    seed: int = 0,
    keep: tuple[str, ...] = ("*",),
) -> DataFrame:
    """What the mix takes of each of ``docs`` (doc_id, text, source).

    One row per document: document (a struct of the ``keep`` columns of
    ``docs``, whatever their names), size (words), source_size, target and draws, an array of (pass,
    shard): one entry for each drawn block that holds the document, which is
    always taken whole.  The document that would close a source's quota is taken
    if that comes nearer to the target than leaving it out.  ``shards`` is a power
    of two.  Documents without words are never drawn; null is a source of its
    own; repeated rows and null doc_ids are documents of their own; no rows give
    no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    mix_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select(F.struct(*keep).alias("document"), "doc_id", "source", size.alias("size"), mix_key.alias("mix_key"))
    stretch = F.floor(F.pmod("mix_key", F.lit(1 << 40)) / ((1 << 40) // STRETCHES))
    sized = sized.withColumn("stretch", stretch).withColumn("source_key", _key("source"))
    stretches = sized.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    whole = Window.partitionBy("source")
    before = whole.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        F.col("source").alias("s"),
        F.col("stretch").alias("t"),
        F.coalesce(F.sum("words").over(before), F.lit(0)).alias("words_before"),
    )
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    block_words = F.ceil(F.greatest(F.sum("source_size").over(Window.partitionBy(F.lit(1))), F.lit(1)) / BLOCKS)
    sources = (
        sources.withColumn("block_words", block_words)
        .withColumn("passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
        .withColumn("rest", F.round("target").cast("bigint") - F.col("passes") * F.col("source_size"))
        .withColumn("pass_blocks", F.ceil(F.col("source_size") / F.col("block_words")))
        .withColumn("blocks", F.col("passes") * F.col("pass_blocks") + F.ceil(F.greatest("rest", F.lit(0)) / F.col("block_words")))
    )
    dealt = deal_blocks(sources, shards, seed).withColumnRenamed("source", "d")
    sources = sources.join(dealt, _same("source", "d"), "left").withColumnRenamed("source", "q").drop("d", "weight")
    # All that a document needs to know stands with its stretch, so that texts
    # move once for the order and the join.
    stretches = stretches.join(sources, _same("s", "q")).withColumn("source_key", _key("s")).drop("s", "q")
    stretches = stretches.withColumnRenamed("t", "stretch")

    in_order = Window.partitionBy("source_key", "stretch").orderBy(F.pmod("mix_key", F.lit(1 << 40)), "mix_key", "doc_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        sized.withColumn("within", F.sum("size").over(so_far) - F.col("size"))
        .join(stretches, ["source_key", "stretch"])
        .withColumn("start", F.col("words_before") + F.col("within"))
    )
    block = F.floor(F.col("start") / F.col("block_words"))
    draws = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("passes")),
        lambda p: F.struct(
            p.alias("pass"), F.get("dealt", (p * F.col("pass_blocks") + block).cast("int")).alias("shard")
        ),
    )
    in_quota = 2 * F.col("start") + F.col("size") < 2 * F.col("rest")  # its middle lies before the end of the quota
    drawn = lambda d: d["shard"].isNotNull() & (F.col("size") > 0) & ((d["pass"] < F.col("passes")) | in_quota)
    return placed.select("document", "size", "source_size", "target", F.filter(draws, drawn).alias("draws"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: shard and document (a struct of all columns of ``docs``), a
    row for each time that a document is taken, in a random order within each
    shard.  See ``plan_mix``."""
    drawn = plan_mix(docs, **options).select("document", F.explode("draws").alias("draw"))
    order = F.xxhash64(F.lit("order"), "document.doc_id", "draw.pass", F.length("document.text"))
    return (
        drawn.select(F.col("draw.shard").alias("shard"), order.alias("mix_order"), "document")
        .repartitionByRange("shard", "mix_order")
        .sortWithinPartitions("shard", "mix_order")
        .select("shard", "document")
    )
