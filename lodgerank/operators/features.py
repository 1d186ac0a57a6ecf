"""Long feature tables, the feature dictionary and sparse rows.

Features are (feature_class, feature_type, feature_category, feature_value)
rows per example, in three families:

* ``user_rfm``: the example's recency, frequency and monetary bands, one-hot;
* ``user_affinities``: the guest's affinity with each touched facet value;
* ``listing``: the example listing's five facets, one-hot.

The dictionary numbers the distinct (class, type, category) triples 1..D in
byte-wise order; scoring rows are encoded with the training dictionary and
features it does not know are dropped while their example stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.functions.bins import fraction_bands
from lodgerank.functions.sequencing import dense_index

FEATURE_NAME = ["feature_class", "feature_type", "feature_category"]
PAIR_TYPE = "array<struct<feature_id:int,feature_value:double>>"

# Band cuts as fractions of each column's maximum: (fraction, label) for the
# left-closed lower bands, then the label of everything above.
RECENCY_BANDS = ([(0.33, "high"), (0.66, "medium")], "low")
FREQUENCY_BANDS = ([(0.20, "low"), (0.80, "medium")], "high")
MONETARY_BANDS = ([(0.15, "low"), (0.50, "medium")], "high")


def rfm_maxima(examples: DataFrame) -> dict:
    row = examples.agg(
        F.max("recency").alias("recency"),
        F.max("frequency").alias("frequency"),
        F.max("monetary").alias("monetary"),
    ).first()
    return row.asDict()


def rfm_bins(examples: DataFrame, maxima: dict | None = None) -> DataFrame:
    """Add recency_bin, frequency_bin and monetary_bin at fractions of the
    column maxima (default: the maxima of ``examples``, read on the driver)."""
    mx = maxima or rfm_maxima(examples)
    cols = []
    for c, (cuts, top) in [
        ("recency", RECENCY_BANDS),
        ("frequency", FREQUENCY_BANDS),
        ("monetary", MONETARY_BANDS),
    ]:
        m = F.lit(None).cast("double") if mx[c] is None else F.lit(float(mx[c]))
        cols.append(fraction_bands(F.col(c), m, cuts, top).alias(f"{c}_bin"))
    return examples.select("*", *cols)


def rfm_features(binned: DataFrame, key: list[str]) -> DataFrame:
    """Three one-hot 'user_rfm' rows per example."""
    long = binned.select(*key, "recency_bin", "frequency_bin", "monetary_bin").unpivot(
        key,
        [
            F.col("recency_bin").alias("recency"),
            F.col("frequency_bin").alias("frequency"),
            F.col("monetary_bin").alias("monetary"),
        ],
        "feature_type",
        "feature_category",
    )
    return long.select(
        *key,
        F.lit("user_rfm").alias("feature_class"),
        "feature_type",
        "feature_category",
        F.lit(1.0).alias("feature_value"),
    )


def affinity_features(affinities: DataFrame, key: list[str]) -> DataFrame:
    """One continuous 'user_affinities' row per affinity row; zeros kept."""
    return affinities.select(
        *key,
        F.lit("user_affinities").alias("feature_class"),
        F.col("metadata_type").alias("feature_type"),
        F.col("metadata_value").alias("feature_category"),
        F.col("affinity").cast("double").alias("feature_value"),
    )


def listing_features(examples: DataFrame, facets: DataFrame, key: list[str]) -> DataFrame:
    """Five one-hot 'listing' rows per example from its listing's facets."""
    return examples.select(*key).join(facets, "listing_id").select(
        *key,
        F.lit("listing").alias("feature_class"),
        F.col("metadata_type").alias("feature_type"),
        F.col("metadata_value").alias("feature_category"),
        F.lit(1.0).alias("feature_value"),
    )


def stitch_features(*families: DataFrame) -> DataFrame:
    """The union of feature families, every row kept."""
    out = families[0]
    for f in families[1:]:
        out = out.unionByName(f)
    return out


def feature_dictionary(features: DataFrame) -> DataFrame:
    """Distinct (class, type, category) numbered 1..D in byte-wise order.

    Spark compares strings by their UTF-8 bytes; the numbering is a
    distributed dense index rather than a one-partition window.
    """
    names = features.select(*FEATURE_NAME).distinct()
    return dense_index(names, FEATURE_NAME, "feature_id").select(
        *FEATURE_NAME, F.col("feature_id").cast("int")
    )


def dictionary_from_model(factors: DataFrame) -> DataFrame:
    """The feature dictionary of a saved model's parameter table (bias excluded)."""
    return feature_dictionary(factors.where(F.col("feature_class") != "bias").select(*FEATURE_NAME))


def encode_features(features: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach feature_id; triples missing from the dictionary are dropped."""
    return features.join(dictionary, FEATURE_NAME)


def sparse_rows(examples: DataFrame, encoded: DataFrame, key: list[str], num_features: int) -> DataFrame:
    """One row per example: (feature_id, feature_value) pairs ascending by id.

    Every example of ``examples`` is kept; one without known features gets
    an empty array.  A row holds at most the example's own few dozen
    features, so collecting them per key is bounded.
    """
    pairs = encoded.groupBy(*key).agg(
        F.sort_array(
            F.collect_list(
                F.struct(F.col("feature_id").cast("int").alias("feature_id"),
                         F.col("feature_value").cast("double").alias("feature_value"))
            )
        ).alias("features")
    )
    out = examples.select(*key).join(pairs, key, "left")
    return out.select(
        *key,
        F.coalesce(F.col("features"), F.array().cast(PAIR_TYPE)).alias("features"),
        F.lit(int(num_features)).alias("num_features"),
    )


def _pair_arrays(long: DataFrame, key: list[str], dictionary: DataFrame, name: str) -> DataFrame:
    """key + ``name``: the encoded (id, value) pairs of a long table, sorted."""
    enc = encode_features(long, dictionary)
    return enc.groupBy(*key).agg(
        F.sort_array(
            F.collect_list(
                F.struct(F.col("feature_id").cast("int").alias("feature_id"),
                         F.col("feature_value").cast("double").alias("feature_value"))
            )
        ).alias(name)
    )


def assembled_rows(
    examples: DataFrame,
    snapshot_affinities: DataFrame,
    facets: DataFrame,
    dictionary: DataFrame,
    key: list[str],
    maxima: dict | None = None,
) -> DataFrame:
    """Sparse rows equal to encoding the stitched long table of ``examples``,
    built from the parts each family depends on instead of regrouping it.

    RFM pairs depend only on the three bands (a few dozen combinations at
    most, so they are broadcast), affinity pairs on the (user_id, frequency)
    snapshot, and listing pairs on the listing.  Each part is encoded and
    gathered once at its own grain; examples then join the three arrays.
    """
    binned = rfm_bins(examples, maxima)
    bands = ["recency_bin", "frequency_bin", "monetary_bin"]
    combos = binned.select(*bands).distinct().select(
        *bands, *[F.col(b).alias(f"k_{b}") for b in bands]
    )
    rfm_long = rfm_features(combos, [f"k_{b}" for b in bands])
    rfm_pairs = _pair_arrays(rfm_long, [f"k_{b}" for b in bands], dictionary, "rfm_pairs").select(
        *[F.col(f"k_{b}").alias(b) for b in bands], "rfm_pairs"
    )
    aff_pairs = _pair_arrays(
        affinity_features(snapshot_affinities, ["user_id", "frequency"]), ["user_id", "frequency"], dictionary,
        "aff_pairs",
    )
    facet_long = facets.select(
        "listing_id",
        F.lit("listing").alias("feature_class"),
        F.col("metadata_type").alias("feature_type"),
        F.col("metadata_value").alias("feature_category"),
        F.lit(1.0).alias("feature_value"),
    )
    listing_pairs = _pair_arrays(facet_long, ["listing_id"], dictionary, "listing_pairs")
    empty = F.array().cast(PAIR_TYPE)
    rows = (
        binned.select(*key, *bands)
        .join(F.broadcast(rfm_pairs), bands, "left")
        .join(aff_pairs, ["user_id", "frequency"], "left")
        .join(listing_pairs, "listing_id", "left")
    )
    pairs = F.array_sort(
        F.concat(
            F.coalesce("rfm_pairs", empty), F.coalesce("aff_pairs", empty), F.coalesce("listing_pairs", empty)
        )
    )
    return rows.select(*key, pairs.alias("features"))


def assign_row_ids(examples: DataFrame, order: list[str]) -> DataFrame:
    """Dense row_id 1..n in ``order``, independent of partitioning."""
    return dense_index(examples, order, "row_id")


def libsvm_line(row_id: str, features: str, num_features: int):
    """'<row_id> <id>:<value> ... <D+1>:0.0' as a JVM-side expression."""
    pairs = F.transform(
        F.col(features),
        lambda p: F.concat(p["feature_id"].cast("string"), F.lit(":"), p["feature_value"].cast("string")),
    )
    tail = F.array(F.lit(f"{int(num_features) + 1}:0.0"))
    return F.array_join(F.concat(F.array(F.col(row_id).cast("string")), pairs, tail), " ")
