"""Catalogue preparation: attribute bins, string facets and sampling.

Facets are the long (listing_id, metadata_type, metadata_value) form of a
listing's five attributes.  Every value is text and a missing value is the
text ``'null'``, so facets can be joined to a feature dictionary and used as
one-hot features; numeric-looking labels such as ``'+10'`` stay text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.functions.bins import bin_column
from lodgerank.functions.keyed import keyed_uniform
from lodgerank.functions.sequencing import dense_index
from lodgerank.sources.tables import LISTING_COLUMNS

# Nightly price bands (low, high, label, which ends are closed); any other
# value, negatives included, is '500+'.
PRICE_BINS = [
    (0.0, 50.99, "0-50", "both"),
    (50.99, 100.99, "51-100", "right"),
    (100.99, 200.99, "101-200", "right"),
    (200.99, 300.99, "201-300", "right"),
    (300.99, 500.99, "301-500", "right"),
]
PRICE_OTHERWISE = "500+"

# Review score bands; anything above 5 is 'out_of_range'.
RATING_BINS = [
    (None, 2.0, "0-1", "left"),
    (2.0, 4.0, "2-3", "left"),
    (4.0, 4.4, "4-4.3", "left"),
    (4.4, 4.9, "4.4-4.8", "left"),
    (4.9, 5.0, "4.9-5.0", "both"),
]
RATING_OTHERWISE = "out_of_range"

# Capacities above the cap fold into one category.
CAPACITY_CAP = 10
CAPACITY_LABEL = "+10"

NULL_TEXT = "null"

# Facet names in output order, each with the listing column it comes from.
FACET_TYPES = [
    ("host_is_superhost", "host_is_superhost"),
    ("neighbourhood", "neighbourhood_group"),
    ("accommodates", "accommodates"),
    ("price_bin", "price"),
    ("rating_bin", "review_scores_rating"),
]


def price_bin(price: Column) -> Column:
    return bin_column(price, PRICE_BINS, otherwise=PRICE_OTHERWISE, null_label=NULL_TEXT)


def rating_bin(rating: Column) -> Column:
    return bin_column(rating, RATING_BINS, otherwise=RATING_OTHERWISE, null_label=NULL_TEXT)


def capacity_category(capacity: Column, cap: int = CAPACITY_CAP, label: str = CAPACITY_LABEL) -> Column:
    """``label`` above ``cap``, else the integer's decimal text; NULL is 'null'."""
    return (
        F.when(capacity.isNull(), F.lit(NULL_TEXT))
        .when(capacity > F.lit(cap), F.lit(label))
        .otherwise(capacity.cast("string"))
    )


def text_or_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def with_price_bins(listings: DataFrame) -> DataFrame:
    return listings.select("listing_id", "price", price_bin(F.col("price")).alias("price_bin"))


def with_rating_bins(listings: DataFrame) -> DataFrame:
    return listings.select(
        "listing_id",
        "review_scores_rating",
        rating_bin(F.col("review_scores_rating")).alias("rating_bin"),
    )


def with_capacity_category(listings: DataFrame) -> DataFrame:
    return listings.select(
        "listing_id",
        "accommodates",
        capacity_category(F.col("accommodates")).alias("accommodates_category"),
    )


def clean_listings(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, set_aside): listings whose five attributes are all present and
    plausible, and the others with ``reason``, the first attribute at fault.

    Area names that differ in case or outer white space are one area, written in
    its most frequent spelling, the byte-wise smallest of equally frequent ones.
    """
    area = F.regexp_replace("neighbourhood_group", r"(?U)^\s+|\s+$", "")
    rows = listings.select(*LISTING_COLUMNS, area.alias("area"), F.lower(area).alias("area_key"))
    spellings = rows.where("area <> ''").groupBy("area_key", "area").agg(F.count(F.lit(1)).alias("n"))
    chosen = spellings.groupBy("area_key").agg(F.min(F.struct(-F.col("n"), "area"))["area"].alias("spelling"))
    usable = {
        "host_is_superhost": F.col("host_is_superhost").isin(0, 1),
        "neighbourhood_group": F.col("area") != "",
        "accommodates": F.col("accommodates") >= 1,
        "price": (F.col("price") > 0) & (F.col("price") < float("inf")),  # NaN sorts above infinity
        "review_scores_rating": F.col("review_scores_rating").between(0, 5),
    }
    reason = F.coalesce(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in usable.items()])
    judged = rows.withColumn("reason", reason)
    clean = judged.where("reason is null").join(chosen, "area_key")
    clean = clean.withColumn("neighbourhood_group", F.col("spelling")).select(*LISTING_COLUMNS)
    return clean, judged.where("reason is not null").select(*LISTING_COLUMNS, "reason")


def facet_values(listings: DataFrame) -> DataFrame:
    """One wide row per listing with the five facet values as text."""
    return listings.select(
        "listing_id",
        text_or_null(F.col("host_is_superhost")).alias("host_is_superhost"),
        text_or_null(F.col("neighbourhood_group")).alias("neighbourhood"),
        capacity_category(F.col("accommodates")).alias("accommodates"),
        price_bin(F.col("price")).alias("price_bin"),
        rating_bin(F.col("review_scores_rating")).alias("rating_bin"),
    )


def listing_facets(listings: DataFrame) -> DataFrame:
    """Five (listing_id, metadata_type, metadata_value) rows per listing.

    A single projection followed by ``unpivot``: one scan, no unions.
    """
    wide = facet_values(listings)
    return wide.unpivot(
        "listing_id",
        [name for name, _ in FACET_TYPES],
        "metadata_type",
        "metadata_value",
    )


def attribute_ranges(listings: DataFrame, numeric: list[str] | None = None) -> DataFrame:
    """Minimum, maximum and spread of each numeric attribute (nulls ignored).

    The largest pairwise difference equals max - min, so one aggregate over
    the catalogue replaces a pass over all pairs.
    """
    numeric = numeric or ["accommodates", "price", "review_scores_rating"]
    stats = listings.agg(
        *[F.min(F.col(c).cast("double")).alias(f"min_{c}") for c in numeric],
        *[F.max(F.col(c).cast("double")).alias(f"max_{c}") for c in numeric],
    )
    rows = [
        F.struct(
            F.lit(c).alias("attribute"),
            F.col(f"min_{c}").alias("min_value"),
            F.col(f"max_{c}").alias("max_value"),
            (F.col(f"max_{c}") - F.col(f"min_{c}")).alias("value_range"),
        )
        for c in numeric
    ]
    return stats.select(F.inline(F.array(*rows)))


def sample_listings(listings: DataFrame, fraction: float = 0.05, seed: int = 2195) -> DataFrame:
    """Repeatable Bernoulli sample, renumbered 1..n in listing_id order.

    Whether a listing is kept depends only on (seed, listing_id), so any
    partitioning keeps the same rows; the renumbering is a distributed dense
    index, not a one-partition window.
    """
    kept = listings.select(*LISTING_COLUMNS).where(
        keyed_uniform(seed, "sample_listings", "listing_id") < F.lit(float(fraction))
    )
    out = dense_index(kept, ["listing_id"], "sample_id")
    return out.select("sample_id", *LISTING_COLUMNS)
