"""Shards of nearly equal size, cut by sampled splitters.

Documents are ordered by a key that puts equal texts side by side.  A sample
drawn in proportion to size gives quantile boundaries of fine key ranges; the
exact size of each range is then counted, ranges that turned out too full are
sampled again and subdivided, and every document's exact place in the key order
follows from the ranges before its own.  No task sorts more than one range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lodgerank.sources.files import new_work_dir

#: Low bits of a key tell equal texts apart; the rest is a hash of the text.
ROW_BITS = (1 << 24) - 1
RANGE_BYTES = 64 << 20
MOST_RANGES = 1 << 14
DRAWS = 32


def _range_of(splitters: np.ndarray):
    @pandas_udf("int")
    def find(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), "right").astype(np.int32))

    return find


def _weighted_keys(keyed: DataFrame, every: float) -> np.ndarray:
    """Keys drawn about once for each ``every`` bytes, the same in each run."""
    chance = F.pmod(F.xxhash64(F.lit("draw"), "key"), F.lit(1 << 20)) / float(1 << 20)
    draws = F.floor(F.col("size") / every + chance)
    drawn = keyed.select("key", draws.alias("n")).where("n > 0").toPandas()
    return np.sort(np.repeat(drawn["key"].to_numpy(np.int64), drawn["n"]))


def assign_shards(docs: DataFrame, shards: int = 8, keep: tuple[str, ...] = (), whole_group: float = 0.01) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into ``shards`` of nearly equal size.

    One row per document: doc_id, the ``keep`` columns, size (UTF-8 bytes plus
    one), shard, and slot, gapless from 0 in each shard.  Equal texts share a
    shard while they fill at most the part ``whole_group`` of it; larger groups
    are dealt apart, so that shards stay even: 0 lets every group part, 1 only
    those that no shard can hold.  A null text has size 1; null and repeated doc_ids are documents of their own; no rows
    give no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64(text).bitwiseAND(~ROW_BITS).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(ROW_BITS))
    keyed = docs.select(
        "doc_id", *keep, (F.octet_length(text) + 1).cast("bigint").alias("size"), key.alias("key")
    )
    total = keyed.agg(F.sum("size")).first()[0] or 0
    target = max(total / MOST_RANGES, min(RANGE_BYTES, total / (8 * shards)), 1)
    drawn = _weighted_keys(keyed, target / DRAWS)
    splitters = np.unique(drawn[DRAWS::DRAWS] & ~ROW_BITS)  # between texts
    while True:
        ranged = keyed.withColumn("range", _range_of(splitters)("key"))
        sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).toPandas()
        full = sizes.loc[(sizes["bytes"] > 2 * target) & (sizes["rows"] > 1), "range"].tolist()
        if not full:
            break
        within = _weighted_keys(ranged.where(F.col("range").isin(full)), target / DRAWS)
        finer = np.union1d(splitters, within[DRAWS::DRAWS])  # may part equal texts
        if len(finer) == len(splitters):
            break
        splitters = finer

    sizes = sizes.sort_values("range")
    before = pd.DataFrame(
        {
            "range": sizes["range"],
            "bytes_before": sizes["bytes"].cumsum() - sizes["bytes"],
            "rows_before": sizes["rows"].cumsum() - sizes["rows"],
        }
    )
    before = spark.createDataFrame(before, "range int, bytes_before bigint, rows_before bigint")  # MOST_RANGES or so
    in_order = Window.partitionBy("range").orderBy("key", "doc_id")
    same_text = Window.partitionBy("range", F.col("key").bitwiseAND(~ROW_BITS))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        ranged.withColumn("start", F.sum("size").over(so_far) - F.col("size"))
        .withColumn("row", F.row_number().over(in_order) - 1)
        .withColumn("group_start", F.min("start").over(same_text))
        .withColumn("group_size", F.sum("size").over(same_text))
        .join(F.broadcast(before), "range")
    )
    per_shard = max(total, 1) / shards
    whole = F.col("group_size") <= whole_group * per_shard
    middle = F.when(whole, F.col("group_start") + F.col("group_size") / 2).otherwise(F.col("start") + F.col("size") / 2)
    path = new_work_dir(spark, "shards")
    placed.select(
        "doc_id",
        *keep,
        "size",
        F.least(F.floor((F.col("bytes_before") + middle) / per_shard), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("row")).alias("place"),
    ).write.parquet(path)
    placed = spark.read.parquet(path)
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row for each shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", *keep, "size", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
