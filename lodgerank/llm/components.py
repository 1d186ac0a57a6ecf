"""Connected components of a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.sources.files import new_work_dir


def connected(links: DataFrame) -> DataFrame:
    """id and component, the smallest id that its links reach, for every id in
    ``links`` (a, b).  Ids without links are left out.

    Links are turned until all ids of a component point to its smallest: each
    round first hangs the larger neighbours of an id below its least neighbour,
    then the smaller ones, which about halves the depth.  Rounds are written
    tables, so a lost executor costs one round at most.
    """
    spark, path = links.sparkSession, new_work_dir(links.sparkSession, "links")
    least = F.least("a", "b"), F.greatest("a", "b")
    now = links.where("a <> b").select(least[0].alias("a"), least[1].alias("b")).distinct()
    seen, k = None, 0
    while True:
        now.write.parquet(f"{path}/{k}")
        now = spark.read.parquet(f"{path}/{k}")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
                now.select("a", "a").distinct()
            )
        seen, k = state, k + 1
        both = now.union(now.select("b", "a")).toDF("id", "other")
        low = both.groupBy("id").agg(F.least("id", F.min("other")).alias("low"))
        large = both.where("other > id").join(low, "id").select(F.col("low").alias("a"), F.col("other").alias("b"))
        large = large.where("a <> b").distinct()
        down = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(down, "b").select("low", F.greatest(F.col("a"), F.col("low")).alias("x"), "b")
        now = small.select("low", "b").union(small.select("low", "x").where("low <> x")).toDF("a", "b").distinct()
