"""Descriptive statistics over the clean log: facet counts, quantiles and
approximate distinct guests.

Quantiles use ``percentile_approx`` and distinct counts HyperLogLog sketches
(``hll_sketch_agg``): both merge partial sketches of bounded size, so a hot
listing or a huge table never needs one task to see all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10000
#: Sketches have 2 to this power registers: a relative error of 0.8%.
DISTINCT_LG_K = 14


def facet_booking_counts(clean: DataFrame, facets: DataFrame) -> DataFrame:
    """Per (metadata_type, metadata_value): listings having it, clean bookings
    of those listings and distinct guests among them (0 when unbooked).

    Distinct guests are counted in two aggregation steps, first per
    (facet value, guest), so a value shared by most bookings is spread over
    guests instead of one task.
    """
    per_listing = clean.groupBy("listing_id").agg(F.count(F.lit(1)).alias("b"))
    per_guest_listing = clean.select("user_id", "listing_id").distinct()
    listing_side = (
        facets.join(per_listing, "listing_id", "left")
        .groupBy("metadata_type", "metadata_value")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("bookings"),
        )
    )
    guest_side = (
        per_guest_listing.join(facets, "listing_id")
        .select("metadata_type", "metadata_value", "user_id")
        .distinct()
        .groupBy("metadata_type", "metadata_value")
        .agg(F.count(F.lit(1)).alias("guests"))
    )
    return listing_side.join(guest_side, ["metadata_type", "metadata_value"], "left").select(
        "metadata_type",
        "metadata_value",
        F.col("listings").cast("long"),
        "bookings",
        F.coalesce(F.col("guests"), F.lit(0)).cast("long").alias("guests"),
    )


def approx_quantiles(df: DataFrame, column: str, quantiles: list[float], name: str) -> DataFrame:
    """One row per quantile: (quantile, ``name``) approximated to rank error
    n / QUANTILE_ACCURACY."""
    arr = df.agg(
        F.percentile_approx(column, F.array(*[F.lit(float(q)) for q in quantiles]), QUANTILE_ACCURACY).alias("v")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return arr.select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("v").alias(name))))


def booking_gap_quantiles(log: DataFrame, quantiles: list[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Quantiles of gap_days over repeat bookings (seq > 1)."""
    gaps = log.where(F.col("seq") > 1).select("gap_days")
    out = approx_quantiles(gaps, "gap_days", list(quantiles), "gap_days")
    return out.select(F.col("quantile").cast("double"), F.col("gap_days").cast("int"))


def rfm_quantile_summary(rfm: DataFrame, quantiles: list[float] = (0.25, 0.5, 0.75, 0.98)) -> DataFrame:
    """(measure, quantile, value) for recency, frequency and monetary."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    measures = ["recency", "frequency", "monetary"]
    # One pass over the rows feeds all three sketches.
    found = rfm.agg(*[F.percentile_approx(F.col(m).cast("double"), qs, QUANTILE_ACCURACY).alias(m) for m in measures])
    rows = [F.transform(F.arrays_zip(qs.alias("quantile"), F.col(m).alias("value")),
                        lambda x: F.struct(F.lit(m).alias("measure"), x["quantile"].alias("quantile"),
                                                x["value"].alias("value"))) for m in measures]
    return found.select(F.inline(F.concat(*rows)))


def approx_distinct_guests(clean: DataFrame) -> DataFrame:
    """Per booked listing, HyperLogLog estimate of distinct guests.

    A sketch is as small as its listing's guests are few, and a task holds few at
    once, so memory does not grow with the number of listings."""
    sketch = F.hll_sketch_agg("user_id", F.lit(DISTINCT_LG_K))
    return clean.groupBy("listing_id").agg(F.hll_sketch_estimate(sketch).cast("long").alias("guests"))
