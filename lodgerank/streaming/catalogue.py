"""Continuous application of the catalogue change feed, and refreshing
guests' suggestions as their bookings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgerank.operators.changes import merge_listing_changes
from lodgerank.operators.recommend import similar_to_last_booked
from lodgerank.sources.tables import ATTRIBUTE_COLUMNS
from lodgerank.streaming.batches import latest_rows, start_batches, start_storing, stored_rows, write_batch
from lodgerank.streaming.bookings import new_bookings

_CHANGE = ["changed_at", "change_id", "op", *ATTRIBUTE_COLUMNS]


def start_catalogue_upserts(changes: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest change of every listing, by (changed_at, change_id), however
    late or often changes arrive; ``current_catalogue`` applies them.

    Spark's state holds one change per listing, and a batch stores only the
    listings it has changed."""
    latest = changes.groupBy("listing_id").agg(F.max(F.struct(*_CHANGE)).alias("change")).select("listing_id", "change.*")
    return start_storing(latest, folder, trigger, mode="update")


def current_catalogue(listings: DataFrame, folder: str) -> DataFrame:
    """``listings`` after all changes stored so far."""
    return merge_listing_changes(listings, stored_rows(listings.sparkSession, folder))


def start_recommendation_refresh(
    bookings: DataFrame, listings: DataFrame, neighbours: DataFrame, folder: str, n: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """On every micro-batch, recompute the n suggestions (unbooked neighbours of the
    latest booked listing) of only the guests who booked in it; read them with
    ``current_suggestions``."""
    spark, log = bookings.sparkSession, f"{folder}/log"

    def refresh(batch: DataFrame, number: int) -> None:
        write_batch(batch.where(F.col("user_id").isNotNull()).join(listings.select("listing_id"), "listing_id"), log, number)
        history = spark.read.parquet(f"{log}/rows").where(F.col("batch") <= number)
        touched = history.where(F.col("batch") == number).select("user_id").distinct()
        suggested = similar_to_last_booked(history.join(touched, "user_id", "left_semi"), neighbours, n)
        write_batch(touched.join(suggested, "user_id", "left"), folder, number)

    return start_batches(new_bookings(bookings), folder, refresh, trigger)


def current_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Each guest's suggestions as of the guest's latest booking."""
    return latest_rows(spark, folder, ["user_id"]).where(F.col("rec_rank").isNotNull())
