"""Keeping a stored table of similar listings up to date.

After a batch of catalogue changes, a listing's list can only differ if

* the listing itself was changed or is new;
* the list holds a listing that was changed or deleted; or
* a changed or new listing is more similar than the last one on the list.

The last case is found in reverse: the score of each list's last entry is a
radius, and the few changed listings look up whose radius they lie in.  Such
lists take the newcomers in; only the lists of the first two cases are searched
anew.  All of this holds while the attribute ranges stay, since these scale every
score; once one moves, every list is rebuilt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgerank.operators.similarity import (
    DEFAULT_SPEC,
    SCORE_DECIMALS,
    SimilaritySpec,
    lists_in_reach,
    numeric_ranges,
    score_pairs,
    top_k_similar,
)
from lodgerank.sources import files

#: Folders a stored table is divided into; only those with new lists are replaced.
PARTS = 32


@dataclass(frozen=True)
class Refresh:
    """New lists, in the columns of the table, and what they replace."""

    lists: DataFrame
    #: listing_id of every list that is replaced or, if its listing is gone, removed.
    replaced: DataFrame
    rebuilt: bool


def changed_listings(old: DataFrame, new: DataFrame, spec: SimilaritySpec = DEFAULT_SPEC) -> DataFrame:
    """listing_id, in_old and in_new of all listings whose attributes differ."""
    row = F.struct(*spec.attributes)
    both = old.select(spec.id_col, row.alias("was")).join(new.select(spec.id_col, row.alias("now")), spec.id_col, "full")
    return both.where(~F.col("was").eqNullSafe(F.col("now"))).select(
        spec.id_col, F.col("was").isNotNull().alias("in_old"), F.col("now").isNotNull().alias("in_new")
    )


def refreshed_lists(
    stored: DataFrame, old: DataFrame, new: DataFrame, k: int, work_dir: str, spec: SimilaritySpec = DEFAULT_SPEC
) -> Refresh:
    """What turns ``stored``, the lists of the catalogue ``old``, into those of ``new``.

    Catalogues with about k comparable listings or fewer are rebuilt too.  Steps
    are written below ``work_dir``."""
    spark, idc = stored.sparkSession, spec.id_col

    def written(df: DataFrame, name: str) -> DataFrame:
        files.write_table(df, f"{work_dir}/{name}")
        return files.read_table(spark, f"{work_dir}/{name}")

    ranges = numeric_ranges(new, spec)
    complete = F.lit(True)
    for c, _ in spec.numeric:
        complete = complete & F.col(c).isNotNull()
    enough = min(df.where(complete).count() for df in (old, new)) > k
    if not enough or ranges != numeric_ranges(old, spec):
        every = stored.select(F.col("listing_id_x").alias(idc)).union(new.select(idc)).distinct()
        return Refresh(written(top_k_similar(new, k, spec, ranges), "lists"), written(every, "replaced"), True)

    changed = written(changed_listings(old, new, spec), "changed")
    touched = stored.join(changed.where("in_old").select(F.col(idc).alias("listing_id_y")), "listing_id_y", "left_semi")
    searched = touched.select(F.col("listing_id_x").alias(idc)).union(changed.select(idc))
    # Listings without a score share one list, the smallest ids.
    smallest = [[r[0] for r in df.select(idc).orderBy(idc).limit(k + 1).collect()] for df in (old, new)]
    if smallest[0] != smallest[1]:
        searched = searched.union(new.where(~complete).select(idc))
    searched = written(searched.distinct(), "searched")

    last = stored.where(F.col("similarity_rank") == k).select(
        F.col("listing_id_x").alias(idc), F.col("listing_sim").alias("last_sim"), F.col("listing_id_y").alias("last_id")
    )
    settled = last.where("last_sim is not null").join(searched, idc, "left_anti")
    newcomers = new.join(changed.where("in_new").select(idc), idc, "left_semi").where(complete)
    near = written(lists_in_reach(new.join(settled, idc), newcomers, ranges, spec), "near")
    score, least = F.round("listing_sim", SCORE_DECIMALS), F.round("last_sim", SCORE_DECIMALS)
    enters = (score > least) | ((score == least) & (F.col("listing_id_y") < F.col("last_id")))
    entering = score_pairs(near, new, ranges, spec).join(last.withColumnRenamed(idc, "listing_id_x"), "listing_id_x").where(enters)
    entering = written(entering.drop("last_sim", "last_id"), "entering")
    joined = entering.select("listing_id_x").distinct()

    columns = [c for c in stored.columns if c != "similarity_rank"]
    candidates = stored.join(joined, "listing_id_x", "left_semi").select(columns).union(entering.select(columns))
    candidates = candidates.dropDuplicates(["listing_id_x", "listing_id_y"])  # a stopped update has let some in already
    order = Window.partitionBy("listing_id_x").orderBy(score.desc(), "listing_id_y")
    merged = candidates.withColumn("similarity_rank", F.row_number().over(order)).where(F.col("similarity_rank") <= k)
    lists = top_k_similar(new, k, spec, ranges, only=searched).select(stored.columns).union(merged.select(stored.columns))
    replaced = searched.union(joined.withColumnRenamed("listing_id_x", idc))
    return Refresh(written(lists, "lists"), written(replaced, "replaced"), False)


def store_neighbours(neighbours: DataFrame, path: str) -> None:
    """Write a table of similar listings that ``update_neighbours`` can change in place."""
    files.write_table(neighbours.withColumn("part", _part()), path, ["part"])


def read_neighbours(spark: SparkSession, path: str) -> DataFrame:
    return files.read_table(spark, path).drop("part")


def _part():
    return F.pmod(F.xxhash64("listing_id_x"), F.lit(PARTS)).cast("int")


def update_neighbours(spark: SparkSession, path: str, old: DataFrame, new: DataFrame, k: int, work_dir: str) -> Refresh:
    """Bring the table at ``path`` from the catalogue ``old`` to ``new``, replacing
    only the folders that hold changed lists.

    New folders are complete under ``work_dir`` before the first one is replaced.
    A stopped update can be run again: lists that were replaced already come out
    the same."""
    stored = read_neighbours(spark, path)
    refresh = refreshed_lists(stored, old, new, k, work_dir)
    ready = refresh.lists.withColumn("part", _part())
    if not refresh.rebuilt:  # else no stored list is kept
        gone = refresh.replaced.withColumnRenamed("listing_id", "listing_id_x").distinct()
        parts = F.broadcast(gone.select(_part().alias("part")).distinct())
        kept = files.read_table(spark, path).join(parts, "part", "left_semi").join(gone, "listing_id_x", "left_anti")
        files.write_table(kept.select(ready.columns).union(ready), f"{work_dir}/parts")
        ready = files.read_table(spark, f"{work_dir}/parts")
    ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
    return refresh


def neighbour_differences(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """One row per place (listing_id_x, similarity_rank) whose neighbour differs, or
    whose score does by more than ``tolerance`` or is missing on one side only."""
    place = ["listing_id_x", "similarity_rank"]

    def named(df: DataFrame, age: str) -> DataFrame:
        return df.select(*place, *[F.col(c).alias(f"{age}_{c}") for c in ("listing_id_y", "listing_sim")])

    both = named(before, "old").join(named(after, "new"), place, "full")
    old, new = F.col("old_listing_sim"), F.col("new_listing_sim")
    moved = F.coalesce(F.abs(old - new) > tolerance, old.isNull() != new.isNull())
    return both.where(~F.col("old_listing_id_y").eqNullSafe(F.col("new_listing_id_y")) | moved).select(
        *place, "old_listing_id_y", "new_listing_id_y", "old_listing_sim", "new_listing_sim"
    )
