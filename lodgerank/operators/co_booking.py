"""Listings that share guests: who booked this also booked that.

Two listings overlap by the guests who booked both as a share of those who booked
either.  Pairs are made guest by guest, which a guest with very many listings would
make quadratic.  Such busy guests are few, and are handled by a size bound instead:

* Listings with the same set of busy guests form a class.  If two listings share
  nobody but busy guests, their overlap depends on the two classes and the sizes
  alone, and the smaller the other listing, the larger it is.  So the smallest
  few listings of each class are the only candidates.
* Pairs with another guest in common are made from that guest, and the busy
  guests they share are added from their classes.

Every guest thus counts, and no task pairs up a busy guest's listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Guests with more distinct listings than this are busy.
BUSY = 500


def _larger_overlap_first() -> list[Column]:
    """guests_both / guests_either in falling order, to 62 binary places, so that
    fractions of fewer than 2**31 guests compare exactly."""
    first = "guests_both * 2147483648L div guests_either"
    second = "guests_both * 2147483648L % guests_either * 2147483648L div guests_either"
    return [F.expr(first).desc(), F.expr(second).desc()]


def co_booked_listings(bookings: DataFrame, n: int = 10, busy: int = BUSY) -> DataFrame:
    """Each listing's n listings with the largest overlap of guests, ties by id.

    ``bookings`` are clean ones (user_id, listing_id); repeated bookings count
    once.  Returns listing_id_x, overlap_rank, listing_id_y, guests_both,
    guests_either and overlap.  Listings that share no guest have no rows."""
    booked = bookings.select("user_id", "listing_id").distinct()
    listings_of = booked.groupBy("user_id").agg((F.count(F.lit(1)) > busy).alias("is_busy"))
    booked = booked.join(listings_of, "user_id")
    # The busy guests of a listing are few, as there are few of them at all.
    sizes = booked.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("guests"),
        F.sort_array(F.collect_list(F.when(F.col("is_busy"), F.col("user_id")))).alias("class"),
    )
    x, y = (sizes.select(*[F.col(c).alias(f"{c}_{s}") for c in sizes.columns]) for s in "xy")

    usual = booked.where(~F.col("is_busy"))
    left, right = (usual.select("user_id", F.col("listing_id").alias(f"listing_id_{s}")) for s in "xy")
    pairs = left.join(right, "user_id").where("listing_id_x < listing_id_y").groupBy("listing_id_x", "listing_id_y").count()
    pairs = pairs.join(x, "listing_id_x").join(y, "listing_id_y")
    pairs = pairs.withColumn("both", F.col("count") + F.size(F.array_intersect("class_x", "class_y")))
    swapped = pairs.select(*[F.col(f"{c}_{o}").alias(f"{c}_{s}") for c in ("listing_id", "guests") for s, o in ("xy", "yx")], "both")

    smallest = Window.partitionBy("class_y").orderBy("guests_y", "listing_id_y")
    few = y.where(F.size("class_y") > 0).withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= n + 1)
    classes = few.select("class_y").distinct().withColumn("guest", F.explode("class_y"))
    meeting = classes.withColumnRenamed("class_y", "class_x").join(classes, "guest").groupBy("class_x", "class_y").count()
    through_busy = x.join(meeting, "class_x").join(few, "class_y").where("listing_id_x <> listing_id_y")
    through_busy = through_busy.withColumnRenamed("count", "both").select(swapped.columns)

    # A pair may come from both sides; the one through busy guests then counts too few.
    # Rows of a listing meet once, for its overlaps and for their ranks.
    candidates = pairs.select(swapped.columns).union(swapped).union(through_busy).repartition("listing_id_x")
    overlaps = candidates.groupBy("listing_id_x", "listing_id_y").agg(
        F.max("both").cast("bigint").alias("guests_both"), (F.max("guests_x") + F.max("guests_y") - F.max("both")).alias("guests_either")
    )
    best = Window.partitionBy("listing_id_x").orderBy(*_larger_overlap_first(), "listing_id_y")
    return overlaps.withColumn("overlap_rank", F.row_number().over(best)).where(F.col("overlap_rank") <= n).select(
        "listing_id_x", "overlap_rank", "listing_id_y", "guests_both", "guests_either",
        (F.col("guests_both") / F.col("guests_either")).alias("overlap"),
    )
