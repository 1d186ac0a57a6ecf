"""Labelled training examples, sampled negatives and scoring candidates.

Positive examples are repeat bookings, each with the recency / frequency /
monetary (RFM) snapshot the guest had at that point.  Negatives and scoring
candidates are listings drawn per guest without enumerating guests x
listings: the catalogue is laid out once on a ring in a seeded random order,
each guest walks the ring from a seeded random start in steps of a seeded
random stride, and excluded listings are removed with an anti-join.  Listings
on a walk are distinct by construction, the count is exact without retries,
every listing is equally likely for a guest, neighbours on the ring are not
drawn together more than others, and the work is linear in the output.
"""

from __future__ import annotations

from math import gcd
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.functions.keyed import keyed_hash, keyed_uniform
from lodgerank.functions.sequencing import chunked_sequence, dense_index
from lodgerank.operators.bookings import latest_snapshot

EXAMPLE_KEY = ["user_id", "listing_id", "label", "frequency"]
EXAMPLE_COLUMNS = EXAMPLE_KEY[:3] + ["frequency", "recency", "monetary"]

NEGATIVE_RATIO = 2
CANDIDATES_PER_GUEST = 99
SEED = 2195
# Ring positions per chunk when picking the first survivors of a run.
_RUN_CHUNK = 4096


def positive_examples(log: DataFrame, *also: str) -> DataFrame:
    """Each booking with seq > 1: label 1, frequency = seq - 1, recency =
    gap_days (the gap ending at this booking), monetary = running_avg_price.
    ``also`` names columns of the log to keep."""
    return log.where(F.col("seq") > 1).select(
        "user_id",
        "listing_id",
        F.lit(1).alias("label"),
        (F.col("seq") - 1).cast("int").alias("frequency"),
        F.col("gap_days").cast("int").alias("recency"),
        F.col("running_avg_price").alias("monetary"),
        *also,
    )


def latest_rfm(log: DataFrame) -> DataFrame:
    """Per guest with N > 1 bookings: frequency N, recency = last gap,
    monetary = (r_N * N + p_N) / (N + 1), NULL if either part is NULL."""
    snap = latest_snapshot(log).where(F.col("n") > 1)
    n = F.col("n").cast("double")
    return snap.select(
        "user_id",
        F.col("n").cast("int").alias("frequency"),
        F.col("last.gap_days").cast("int").alias("recency"),
        ((F.col("last.running_avg_price") * n + F.col("last.price")) / (n + F.lit(1.0))).alias(
            "monetary"
        ),
    )


def listing_ring(listings: DataFrame, seed: int, salt: str) -> tuple[DataFrame, int]:
    """(pos, listing_id) with positions 0..N-1 in a seeded random order, and N."""
    ids = listings.select("listing_id").where(F.col("listing_id").isNotNull()).distinct()
    ring = dense_index(
        ids.withColumn("_h", keyed_hash(seed, salt, "listing_id")), ["_h", "listing_id"], "pos"
    ).select((F.col("pos") - 1).alias("pos"), "listing_id")
    return ring, ids.count()


def ring_strides(n_listings: int, seed: int, most: int = 256) -> list[int]:
    """Up to ``most`` steps that share no factor with the ring's length, so that
    each visits every position once before it repeats."""
    if n_listings <= 4 * most:
        found = [s for s in range(1, max(n_listings, 2)) if gcd(s, n_listings) == 1]
        return Random(seed).sample(found, min(most, len(found)))
    draw, found = Random(seed), set()
    while len(found) < most:
        step = draw.randrange(1, n_listings)
        if gcd(step, n_listings) == 1:
            found.add(step)
    return sorted(found)


def draw_from_ring(
    requests: DataFrame,
    ring: DataFrame,
    n_listings: int,
    seed: int,
    salt: str,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Per request (user_id, quota, extra): up to ``quota`` distinct listings.

    A guest reads ``quota + extra`` ring positions (at most the whole ring)
    from a keyed random start in steps of a keyed random stride; ``extra`` must
    be at least the number of the guest's ``exclude`` rows, so that after the
    anti-join at least ``quota`` remain whenever the ring has that many allowed
    listings.
    """
    if n_listings == 0:
        return requests.select("user_id", F.lit(None).cast("long").alias("listing_id")).limit(0)
    n = F.lit(int(n_listings))
    strides = ring_strides(n_listings, seed)
    start = F.floor(keyed_uniform(seed, salt, "user_id") * n).cast("long")
    choice = F.floor(keyed_uniform(seed, f"{salt}_stride", "user_id") * len(strides)).cast("int")
    length = F.least(F.col("quota") + F.col("extra"), n).cast("long")
    # A long run is cut into chunks that are spread over tasks before their
    # positions are listed.
    chunks = requests.where(F.col("quota") > 0).select(
        "user_id",
        "quota",
        start.alias("_start"),
        F.get(F.array(*[F.lit(s).cast("long") for s in strides]), choice).alias("_stride"),
        length.alias("_length"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((length - 1) / _RUN_CHUNK))).alias("_blk"),
    )
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = F.col("_blk") * _RUN_CHUNK
    last = F.least(first + _RUN_CHUNK, F.col("_length")) - 1
    reads = chunks.repartition(tasks, "user_id", "_blk").select("*", F.explode(F.sequence(first, last)).alias("i"))
    reads = reads.select(
        "user_id", "quota", "_blk", "i", F.pmod(F.col("_start") + F.col("i") * F.col("_stride"), n).alias("pos")
    ).join(ring, "pos")
    if exclude is None:
        # Nothing is removed, so every read position is kept.
        return reads.select("user_id", "listing_id")
    reads = reads.join(exclude.select("user_id", "listing_id"), ["user_id", "listing_id"], "left_anti")
    ranked = chunked_sequence(reads, ["user_id"], "_blk", ["i"], index="_k")
    return ranked.where(F.col("_k") <= F.col("quota")).select("user_id", "listing_id")


def sample_negatives(
    positives: DataFrame,
    listings: DataFrame,
    ratio: int = NEGATIVE_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Per guest with n positive rows: min(ratio * n, pool) distinct listings
    that are none of the guest's positive listings, label 0."""
    per_user = positives.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("listing_id").alias("e")
    )
    requests = per_user.select(
        "user_id", (F.col("n") * F.lit(ratio)).alias("quota"), F.col("e").alias("extra")
    )
    exclude = positives.select("user_id", "listing_id").distinct()
    ring, n = listing_ring(listings, seed, "negatives_ring")
    drawn = draw_from_ring(requests, ring, n, seed, "negatives_start", exclude)
    return drawn.select("user_id", "listing_id", F.lit(0).alias("label"))


def borrow_context(negatives: DataFrame, positives: DataFrame, seed: int = SEED) -> DataFrame:
    """Copy to each negative the RFM snapshot of one of the guest's positives.

    For n positives the positive with frequency round(u * (n - 1) + 1),
    halves rounding up, is taken for a keyed uniform u, so the two end
    snapshots are half as likely as the others.
    """
    counts = positives.groupBy("user_id").agg(F.max("frequency").alias("_n"))
    u = keyed_uniform(seed, "borrow_context", "user_id", "listing_id")
    picked = negatives.join(counts, "user_id").select(
        "user_id",
        "listing_id",
        "label",
        F.floor(u * (F.col("_n") - F.lit(1)) + F.lit(1.5)).cast("int").alias("frequency"),
    )
    snapshots = positives.select("user_id", "frequency", "recency", "monetary")
    return picked.join(snapshots, ["user_id", "frequency"]).select(*EXAMPLE_COLUMNS)


def training_examples(
    log: DataFrame,
    listings: DataFrame,
    ratio: int = NEGATIVE_RATIO,
    seed: int = SEED,
) -> DataFrame:
    """Positives plus ``ratio`` sampled negatives per positive, each negative
    carrying a randomly chosen positive snapshot of the same guest."""
    positives = positive_examples(log)
    negatives = sample_negatives(positives, listings, ratio, seed)
    return positives.select(*EXAMPLE_COLUMNS).unionByName(borrow_context(negatives, positives, seed))


def scoring_candidates(
    rfm: DataFrame,
    listings: DataFrame,
    n: int = CANDIDATES_PER_GUEST,
    seed: int = SEED,
) -> DataFrame:
    """min(n, N) distinct random listings per guest of ``rfm`` (booked ones
    included), with the guest's latest snapshot and label 0."""
    ring, n_listings = listing_ring(listings, seed, "candidates_ring")
    requests = rfm.select("user_id", F.lit(int(n)).alias("quota"), F.lit(0).alias("extra"))
    drawn = draw_from_ring(requests, ring, n_listings, seed, "candidates_start")
    return drawn.join(rfm, "user_id").select(
        "user_id", "listing_id", F.lit(0).alias("label"), "frequency", "recency", "monetary"
    )


def split_column(seed: int, keys: list[str], test_fraction: float = 0.1) -> Column:
    """'train' or 'test' decided by (seed, key) alone."""
    u = keyed_uniform(seed, "split", *keys)
    return F.when(u < F.lit(1.0 - test_fraction), F.lit("train")).otherwise(F.lit("test"))


def split_examples(
    examples: DataFrame,
    keys: list[str],
    weights: tuple[float, float] = (0.9, 0.1),
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: each row independently 'train' or 'test' with the given
    weights, repeatable under any partitioning."""
    test_fraction = weights[1] / (weights[0] + weights[1])
    return examples.withColumn("split", split_column(seed, keys, test_fraction))
