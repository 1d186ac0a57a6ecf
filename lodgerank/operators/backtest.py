"""Replaying the past: how well recommendations foresee what guests booked next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_at(clean: DataFrame, instant: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(history, targets) of clean bookings as of ``instant``.

    The history holds what was booked before; targets (user_id, listing_id) are
    what each guest booked from then on and never before."""
    before = F.col("booked_at") < F.lit(instant)
    history = clean.where(before)
    pairs = clean.groupBy("user_id", "listing_id").agg(F.max(before).alias("known"))
    return history, pairs.where(~F.col("known")).select("user_id", "listing_id")


def judged_targets(history: DataFrame, targets: DataFrame, least: int = 2) -> DataFrame:
    """The targets of guests with ``least`` bookings or more in their history."""
    enough = history.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    return targets.join(enough.select("user_id"), "user_id", "left_semi")


def ranking_measures(recommended: dict[str, DataFrame], targets: DataFrame) -> DataFrame:
    """One row per recommender, measured over the guests with ``targets``.

    ``recommended`` has each one's (user_id, listing_id, rec_rank).  guests is their
    number and hits that of recommended targets; hit_rate is the share of guests
    with a hit, recall the mean share of a guest's targets that were recommended,
    and mrr the mean of 1 / rank of the first hit, 0 without one.  Without guests
    the counts are 0 and the rest is null."""
    wanted = targets.groupBy("user_id").agg(F.count(F.lit(1)).alias("targets"))
    rows = None
    for name, offered in recommended.items():
        hits = offered.select("user_id", "listing_id", "rec_rank").join(targets, ["user_id", "listing_id"])
        hits = hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"), F.min("rec_rank").alias("first"))
        found = wanted.join(hits, "user_id", "left").agg(
            F.count(F.lit(1)).alias("guests"),
            F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
            F.avg(F.col("hits").isNotNull().cast("int")).alias("hit_rate"),
            F.avg(F.coalesce(F.col("hits") / F.col("targets"), F.lit(0.0))).alias("recall"),
            F.avg(F.coalesce(1 / F.col("first"), F.lit(0.0))).alias("mrr"),
        )
        found = found.select(F.lit(name).alias("recommender"), "*")
        rows = found if rows is None else rows.union(found)
    return rows
