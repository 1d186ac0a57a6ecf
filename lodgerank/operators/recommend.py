"""Turning scores and neighbours into ranked suggestions per guest.

Every "top n per guest excluding what the guest already booked" here avoids
pairing guests with whole candidate lists: the candidate list is ranked once
(per area, per listing, ...), each guest reads only the first n + e entries
of it, e being how many listings the guest has booked, through an equi-join
on (list, rank), and the guest's own bookings are removed with an anti-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgerank.functions.sequencing import chunked_sequence

TOP_N = 10
SCORE_DECIMALS = 9


def latest_bookings(log: DataFrame) -> DataFrame:
    """Per guest: the listing of the latest booking (by booked_at, then
    booking_id, the log's sequence order), the booking count and the number
    of distinct listings booked.  Works on the sequenced log or directly on
    clean bookings; all three are partial aggregates."""
    return log.groupBy("user_id").agg(
        F.max(F.struct("booked_at", "booking_id", "listing_id"))["listing_id"].alias("last_listing_id"),
        F.count(F.lit(1)).alias("n_bookings"),
        F.countDistinct("listing_id").alias("n_listings"),
    )


def booked_pairs(log: DataFrame) -> DataFrame:
    return log.select("user_id", "listing_id").distinct()


def next_similar_listing(log: DataFrame, neighbours: DataFrame, listings: DataFrame, rank: int = 1) -> DataFrame:
    """Per guest: the neighbour at ``rank`` of the latest booked listing and
    its price; both NULL when there is no such rank."""
    last = latest_bookings(log).select("user_id", F.col("last_listing_id").alias("listing_id"))
    nb = neighbours.where(F.col("similarity_rank") == rank).select(
        F.col("listing_id_x").alias("listing_id"), F.col("listing_id_y").alias("sim_listing_id")
    )
    prices = listings.select(F.col("listing_id").alias("sim_listing_id"), F.col("price").alias("sim_price"))
    return (
        last.join(nb, "listing_id", "left")
        .join(prices, "sim_listing_id", "left")
        .select(
            "user_id",
            "listing_id",
            F.lit(rank).cast("int").alias("similarity_rank"),
            "sim_listing_id",
            "sim_price",
        )
    )


def similar_to_last_booked(log: DataFrame, neighbours: DataFrame, n: int = TOP_N) -> DataFrame:
    """The first n neighbours of each guest's latest booked listing that the
    guest never booked, in similarity order."""
    last = latest_bookings(log)
    reads = last.select(
        "user_id",
        F.col("last_listing_id").alias("listing_id_x"),
        F.explode(F.sequence(F.lit(1), (F.lit(n) + F.col("n_listings")).cast("int"))).alias("similarity_rank"),
    )
    cand = reads.join(neighbours, ["listing_id_x", "similarity_rank"]).select(
        "user_id", F.col("listing_id_y").alias("listing_id"), "similarity_rank", "listing_sim"
    )
    cand = cand.join(booked_pairs(log), ["user_id", "listing_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("similarity_rank")
    return (
        cand.withColumn("rec_rank", F.row_number().over(w))
        .where(F.col("rec_rank") <= n)
        .select(F.col("user_id"), F.col("rec_rank").cast("int"), "listing_id",
                F.col("similarity_rank").cast("int"), "listing_sim")
    )


def popular_listings_by_area(clean: DataFrame, listings: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n most booked listings per area (as stored), ties by listing_id.

    Counts are partial aggregates; the per-area limit is applied before the
    shuffle by Spark's window group limit.
    """
    counts = clean.groupBy("listing_id").agg(F.count(F.lit(1)).alias("bookings"))
    areas = listings.select("listing_id", "neighbourhood_group").where(
        F.col("neighbourhood_group").isNotNull()
    )
    w = Window.partitionBy("neighbourhood_group").orderBy(F.col("bookings").desc(), F.col("listing_id"))
    return (
        counts.join(areas, "listing_id")
        .withColumn("popularity_rank", F.row_number().over(w))
        .where(F.col("popularity_rank") <= n)
        .select("neighbourhood_group", F.col("popularity_rank").cast("int"), "listing_id", "bookings")
    )


def top_n_in_latest_area(log: DataFrame, listings: DataFrame, scores: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per guest with >= 2 bookings: the n best-scored listings in the area of
    the latest booked listing, excluding every listing the guest booked.

    ``scores`` is (listing_id, y_prob) with a guest-independent score.  Each
    area's listings are ranked once (in chunks of the score range, so a big
    area is not one task), then each guest reads ranks 1..n + e of its area.
    """
    area_of = listings.select("listing_id", "neighbourhood_group")
    last = (
        latest_bookings(log)
        .where(F.col("n_bookings") >= 2)
        .join(area_of.withColumnRenamed("listing_id", "last_listing_id"), "last_listing_id")
        .where(F.col("neighbourhood_group").isNotNull())
    )
    ranked_scores = (
        scores.select("listing_id", F.round("y_prob", SCORE_DECIMALS).alias("_s"), "y_prob")
        .join(area_of.where(F.col("neighbourhood_group").isNotNull()), "listing_id")
        .withColumn("_neg", -F.col("_s"))
        .withColumn("_blk", F.floor(F.col("_neg") * F.lit(4096.0)).cast("long"))
    )
    ranked = chunked_sequence(ranked_scores, ["neighbourhood_group"], "_blk", ["_neg", "listing_id"], index="area_rank")
    reads = last.select(
        "user_id",
        "neighbourhood_group",
        F.explode(F.sequence(F.lit(1).cast("long"), (F.lit(n) + F.col("n_listings")).cast("long"))).alias(
            "area_rank"
        ),
    )
    cand = reads.join(ranked.select("neighbourhood_group", "area_rank", "listing_id", "y_prob"),
                      ["neighbourhood_group", "area_rank"])
    cand = cand.join(booked_pairs(log), ["user_id", "listing_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("area_rank")
    return (
        cand.withColumn("rec_rank", F.row_number().over(w))
        .where(F.col("rec_rank") <= n)
        .select("user_id", F.col("rec_rank").cast("int"), "listing_id", "y_prob")
    )


def top_n_by_score(scored: DataFrame, n: int = TOP_N) -> DataFrame:
    """Each guest's n highest y_prob listings among its own scored
    candidates, ties by listing_id; the limit runs before the shuffle."""
    w = Window.partitionBy("user_id").orderBy(F.col("y_prob").desc(), F.col("listing_id"))
    return (
        scored.withColumn("rec_rank", F.row_number().over(w))
        .where(F.col("rec_rank") <= n)
        .select("user_id", "listing_id", "y_prob", F.col("rec_rank").cast("int"))
    )


def popular_near_home(guests: DataFrame, clean: DataFrame, listings: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n most booked listings in each guest's ``home_area``, or of all areas if
    it is missing or nothing there was ever booked.

    Areas are compared without outer white space and case.  The lists hold n rows
    per area, and each guest reads one of them."""

    def area(column: str) -> Column:
        name = F.lower(F.btrim(F.col(column), F.lit(" \t\n\r\x0b\x0c")))
        return F.when(name != "", name)

    counts = clean.groupBy("listing_id").agg(F.count(F.lit(1)).alias("bookings"))
    booked = counts.join(listings.select("listing_id", area("neighbourhood_group").alias("area")), "listing_id")
    in_area = Window.partitionBy("area").orderBy(F.desc("bookings"), "listing_id")
    local = booked.where("area is not null").withColumn("rec_rank", F.row_number().over(in_area)).where(F.col("rec_rank") <= n)
    everywhere = booked.orderBy(F.desc("bookings"), "listing_id").limit(n)
    everywhere = everywhere.withColumn("rec_rank", F.row_number().over(Window.orderBy(F.desc("bookings"), "listing_id")))
    lists = local.select("area", "rec_rank", "listing_id").union(everywhere.select(F.lit(""), "rec_rank", "listing_id"))
    homes = guests.select("user_id", area("home_area").alias("home"))
    known = local.select(F.col("area").alias("home"), F.col("area")).distinct()
    return homes.join(known, "home", "left").withColumn("area", F.coalesce("area", F.lit(""))).join(lists, "area").select(
        "user_id", "rec_rank", "listing_id"
    )


def recommend_to_all(
    guests: DataFrame, clean: DataFrame, by_model: DataFrame, by_similarity: DataFrame, by_popularity: DataFrame
) -> DataFrame:
    """(user_id, rec_rank, listing_id, source) for every guest, from the source that
    the number of the guest's clean bookings allows: 'model' from two on, 'similar'
    for one, 'popular' for none."""
    bookings = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce("n", F.lit(0))
    source = F.when(n == 0, "popular").when(n == 1, "similar").otherwise("model").alias("source")
    wanted = guests.select("user_id").join(bookings, "user_id", "left").select("user_id", source)
    offers = [("model", by_model), ("similar", by_similarity), ("popular", by_popularity)]
    rows = None
    for name, offered in offers:
        part = offered.select("user_id", "rec_rank", "listing_id").join(wanted.where(F.col("source") == name), "user_id")
        rows = part if rows is None else rows.union(part)
    return rows
