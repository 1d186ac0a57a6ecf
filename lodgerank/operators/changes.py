"""Applying the catalogue change feed.

Each change is a full new attribute set (``upsert``) or a ``delete`` for one
listing.  Per listing the latest change by (changed_at, change_id) wins,
whatever order the feed delivered it in; redelivered copies carry the same
change_id and so change nothing.  The winner is found with a max over a
struct, a partial aggregate that never gathers a listing's changes in one
task, then merged into the catalogue with one full outer join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.sources.tables import ATTRIBUTE_COLUMNS, LISTING_COLUMNS

CATALOGUE_COLUMNS = LISTING_COLUMNS + ["last_change_id"]


def winning_changes(changes: DataFrame) -> DataFrame:
    """(listing_id, changed_at, change_id, op, attributes...) of each listing's latest change."""
    latest = changes.groupBy("listing_id").agg(
        F.max(
            F.struct(
                "changed_at",
                "change_id",
                "op",
                *ATTRIBUTE_COLUMNS,
            )
        ).alias("w")
    )
    return latest.select(
        "listing_id",
        F.col("w.changed_at").alias("changed_at"),
        F.col("w.change_id").alias("change_id"),
        F.col("w.op").alias("op"),
        *[F.col(f"w.{c}").alias(c) for c in ATTRIBUTE_COLUMNS],
    )


def merge_listing_changes(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalogue after the feed: unchanged listings as they are (NULL
    last_change_id), deletes removed, upserts replacing all five attributes
    (NULLs included) and inserting new listings."""
    base = listings.select(*LISTING_COLUMNS)
    win = winning_changes(changes).select(
        "listing_id",
        F.col("change_id").alias("last_change_id"),
        "op",
        *[F.col(c).alias(f"new_{c}") for c in ATTRIBUTE_COLUMNS],
    )
    merged = base.join(win, "listing_id", "full")
    upsert = F.col("op") == F.lit("upsert")
    return merged.where(F.col("op").isNull() | upsert).select(
        "listing_id",
        *[F.when(upsert, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in ATTRIBUTE_COLUMNS],
        "last_change_id",
    )


def catalogue_as_of(listings: DataFrame, changes: DataFrame, instant: dt.datetime) -> DataFrame:
    """The catalogue as it stood at ``instant``: only changes with
    changed_at <= instant count, whenever they were delivered."""
    return merge_listing_changes(listings, changes.where(F.col("changed_at") <= F.lit(instant)))
