"""Gap-weighted facet engagement and peer-normalised affinity.

For an example (guest, frequency f) the guest's history is its bookings with
seq <= f; each booking weighs gap_days / G, G the largest gap in the log.
Engagement (RAdjF) with a facet value is the summed weight of the history's
bookings whose listing has that value; affinity rescales engagement to
[0, 1] among peers with the same cohort, frequency and facet value.

Engagement only ever grows along a guest's history, so instead of joining
every example to every earlier booking (quadratic in a guest's history), it
is a running sum per (guest, facet value): each time a booking touches the
value, the new total holds for every frequency until the next touch.  One row
with that range of frequencies is kept for each touch, so the table grows with
the bookings; examples look up the ranges that hold their frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgerank.sources import files

_SEQ_CHUNK = 4096
#: Frequencies that meet in one join key when examples look up their ranges.
_FREQUENCIES = 64


def largest_gap(log: DataFrame) -> int:
    """G: the largest gap_days in the log (0 for an empty log), on the driver."""
    g = log.agg(F.max("gap_days")).first()[0]
    return int(g or 0)


def booking_weights(log: DataFrame, gap: int | None = None) -> DataFrame:
    """Each booking's weight gap_days / G (0.0 when G is 0); first bookings weigh 0."""
    g = largest_gap(log) if gap is None else gap
    weight = F.lit(0.0) if g == 0 else F.col("gap_days").cast("double") / F.lit(float(g))
    return log.select("user_id", "seq", "listing_id", "gap_days", weight.alias("weight"))


def engagement_ranges(log: DataFrame, facets: DataFrame, gap: int | None = None) -> DataFrame:
    """RAdjF per (user_id, metadata_type, metadata_value), one row for each booking
    that touches the value: it holds from ``first_frequency`` to ``last_frequency``."""
    g = largest_gap(log) if gap is None else gap
    key = ["user_id", "metadata_type", "metadata_value"]
    history = log.groupBy("user_id").agg(F.max("seq").alias("_n"))
    block = F.floor(F.col("seq") / F.lit(_SEQ_CHUNK)).cast("long")
    touches = (
        log.select("user_id", "seq", "listing_id", F.coalesce("gap_days", F.lit(0)).alias("gap"), block.alias("_blk"))
        .join(history, "user_id")
        .join(facets.where("metadata_type is not null and metadata_value is not null"), "listing_id")
    )
    within = Window.partitionBy(*key, "_blk").orderBy("seq")
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = touches.select("*", F.sum("gap").over(upto).alias("_sum"), F.lead("seq").over(within).alias("_next"))

    # Only histories longer than a block have sums to carry from one to the next.
    blocks = touches.where(F.col("_n") >= _SEQ_CHUNK).groupBy(*key, "_blk")
    blocks = blocks.agg(F.sum("gap").alias("_block_sum"), F.min("seq").alias("_block_first"))
    along = Window.partitionBy(*key).orderBy("_blk")
    carried = blocks.select(
        *key,
        "_blk",
        F.sum("_block_sum").over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.lead("_block_first").over(along).alias("_later"),
    )
    total = F.coalesce("_before", F.lit(0)) + F.col("_sum")
    return running.join(carried, [*key, "_blk"], "left").select(
        *key,
        F.col("seq").cast("int").alias("first_frequency"),
        F.coalesce(F.coalesce("_next", "_later") - F.lit(1), F.col("_n")).cast("int").alias("last_frequency"),
        (F.lit(0.0) if g == 0 else total.cast("double") / F.lit(float(g))).alias("RAdjF"),
    )


def engagement_at(ranges: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``snapshots`` (user_id, frequency and any other columns), each with the
    engagement of every value its history touched.  A join key holds a guest's
    ranges over few frequencies, however many bookings the guest has."""
    part = lambda c: F.floor(F.col(c) / F.lit(_FREQUENCIES))
    spread = ranges.withColumn("_part", F.explode(F.sequence(part("first_frequency"), part("last_frequency"))))
    found = snapshots.withColumn("_part", part("frequency")).join(spread, ["user_id", "_part"])
    return found.where("frequency between first_frequency and last_frequency").select(
        *snapshots.columns, "metadata_type", "metadata_value", "RAdjF"
    )


def facet_engagement(
    log: DataFrame,
    facets: DataFrame,
    examples: DataFrame | None = None,
    gap: int | None = None,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """RAdjF per (user_id, frequency, metadata_type, metadata_value).

    Covers every frequency 1..N of each guest (N = the guest's bookings);
    with ``examples`` given, only their (user_id, frequency) pairs are kept,
    with the columns of ``examples`` that ``also`` names.
    Values the history never touches give no row.
    """
    ranges = engagement_ranges(log, facets, gap)
    if examples is not None:
        return engagement_at(ranges, examples.select("user_id", F.col("frequency").cast("int"), *also).distinct())
    frequency = F.explode(F.sequence("first_frequency", "last_frequency")).alias("frequency")
    return ranges.select("user_id", frequency, "metadata_type", "metadata_value", "RAdjF")


PEER_KEY = ["RFM_Cohort", "frequency", "metadata_type", "metadata_value"]


def peer_bounds(engagement: DataFrame) -> DataFrame:
    """Min and max RAdjF per (RFM_Cohort, frequency, metadata_type, metadata_value)."""
    return engagement.groupBy(*PEER_KEY).agg(
        F.min("RAdjF").alias("min_RAdjF"), F.max("RAdjF").alias("max_RAdjF")
    )


def facet_affinity(engagement: DataFrame) -> DataFrame:
    """Add ``affinity`` = (RAdjF - min) / (max - min) among peers, 0.0 when
    max = min.  Peer groups are aggregated first and joined back, so a huge
    peer group is never one window partition.  Engagement is stored, and so are
    the bounds of groups that differ: these are few, and their size tells Spark
    whether the engagement rows need to move for the join."""
    spark = engagement.sparkSession
    path = files.new_work_dir(spark, "affinity")
    files.write_table(engagement.dropna(subset=PEER_KEY), f"{path}/engagement")
    stored = files.read_table(spark, f"{path}/engagement")
    files.write_table(peer_bounds(stored).where("max_RAdjF > min_RAdjF"), f"{path}/bounds")
    j = stored.join(files.read_table(spark, f"{path}/bounds"), PEER_KEY, "left")
    aff = (F.col("RAdjF") - F.col("min_RAdjF")) / (F.col("max_RAdjF") - F.col("min_RAdjF"))
    return j.select(*engagement.columns, F.coalesce(aff, F.lit(0.0)).alias("affinity"))


def snapshot_affinities(
    cohorts: DataFrame,
    log: DataFrame,
    facets: DataFrame,
    gap: int | None = None,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Affinity rows per (user_id, frequency, RFM_Cohort) of a cohort table.

    The snapshot, and so the cohort, is a function of (user_id, frequency):
    every example sharing it (a positive and the negatives that borrowed its
    snapshot, or all candidates of a guest) has the same affinities.
    ``ranges`` may be stored ``engagement_ranges``, shared by several example sets.
    """
    grain = cohorts.select("user_id", "frequency", "RFM_Cohort").distinct()
    if ranges is None:
        ranges = engagement_ranges(log, facets, gap)
    return facet_affinity(engagement_at(ranges, grain))


def example_affinities(cohorts: DataFrame, log: DataFrame, facets: DataFrame, gap: int | None = None,
                       snapshots: DataFrame | None = None) -> DataFrame:
    """Affinity rows for every example of a cohort table: the per-snapshot
    rows (computed once) joined to the examples last.  Each example becomes a
    dozen rows or more, so the examples are spread over all tasks before."""
    aff = snapshots if snapshots is not None else snapshot_affinities(cohorts, log, facets, gap)
    spread = cohorts.select("user_id", "listing_id", "label", "frequency").repartition("user_id", "listing_id")
    return spread.join(
        aff, ["user_id", "frequency"]
    ).select(
        "user_id",
        "listing_id",
        "label",
        "frequency",
        "RFM_Cohort",
        "metadata_type",
        "metadata_value",
        "RAdjF",
        "affinity",
    )
