"""Factorization machine training, scoring and evaluation.

The model is MLlib's binary second-order factorization machine; this module
wires it to the sparse feature rows, reads its parameters back as a table,
scores listings from a saved parameter table without the model object
(cold start), and evaluates rankings with an exact precision-recall curve
computed as distributed running totals.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.functions.sequencing import chunked_sequence, ordered_partitions, reliable_checkpoint

# Training settings: 10 factors, L2 0.05, AdamW, full batch.
FM_SETTINGS = dict(
    factorSize=10,
    regParam=0.05,
    seed=2195,
    maxIter=100,
    stepSize=1.0,
    tol=1e-6,
    miniBatchFraction=1.0,
    initStd=0.01,
    fitIntercept=True,
    fitLinear=True,
    solver="adamW",
)


def dense_vectors(rows: DataFrame, width: int, pairs: str = "features", out: str = "vector") -> DataFrame:
    """(feature_id 1..width, value) pairs to an ML vector of ``width`` (index id - 1)."""
    m = F.map_from_entries(
        F.transform(F.col(pairs), lambda p: F.struct(p["feature_id"], p["feature_value"]))
    )
    arr = F.transform(
        F.sequence(F.lit(1), F.lit(int(width))), lambda i: F.coalesce(F.element_at(m, i), F.lit(0.0))
    )
    return rows.withColumn(out, array_to_vector(arr))


def train_fm(train: DataFrame, features: str = "features", label: str = "label", **overrides) -> FMClassificationModel:
    """Fit the factorization machine on (features vector, label) rows."""
    params = dict(FM_SETTINGS)
    params.update(overrides)
    fm = FMClassifier(featuresCol=features, labelCol=label, **params)
    data = train.select(F.col(features), F.col(label).cast("double").alias(label))
    return fm.fit(data)


def fm_parameters(spark: SparkSession, model: FMClassificationModel) -> DataFrame:
    """One row per feature position (weight, factors) plus feature_id -1 for
    the intercept.  The parameters already live on the driver in the model."""
    linear = model.linear.toArray().tolist()
    factors = model.factors.toArray().tolist()
    rows = [(-1, float(model.intercept), [])]
    rows += [(i, float(linear[i]), [float(v) for v in factors[i]]) for i in range(len(linear))]
    return spark.createDataFrame(rows, "feature_id int, weight double, factors array<double>")


def positive_probability(model: FMClassificationModel, rows: DataFrame, features: str = "features") -> DataFrame:
    """Add y_prob, the model's positive-class probability."""
    scored = model.transform(rows)
    return scored.withColumn("y_prob", vector_to_array(F.col("probability"))[1]).drop(
        "rawPrediction", "probability", "prediction"
    )


def save_model(model: FMClassificationModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> FMClassificationModel:
    return FMClassificationModel.load(path)


def fm_margin(w0: Column, weights: Column, factor_rows: Column, xs: Column | None = None) -> Column:
    """Second-order FM margin from per-row arrays of active features.

    ``weights`` is array<double> of linear weights, ``factor_rows`` the
    matching array<array<double>> of factor vectors and ``xs`` the feature
    values (all 1 when omitted):
    w0 + sum_i w_i x_i + 1/2 * sum_f [(sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2].
    """
    if xs is None:
        xs = F.transform(weights, lambda w: F.lit(1.0))
    lin = F.aggregate(F.zip_with(weights, xs, lambda w, x: w * x), F.lit(0.0), lambda a, b: a + b)
    scaled = F.zip_with(factor_rows, xs, lambda v, x: F.transform(v, lambda e: e * x))
    zero = F.transform(F.element_at(factor_rows, 1), lambda e: F.lit(0.0))
    sums = F.aggregate(scaled, zero, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))
    squares = F.aggregate(
        scaled, F.lit(0.0), lambda acc, v: acc + F.aggregate(v, F.lit(0.0), lambda a, e: a + e * e)
    )
    pair = F.lit(0.5) * (F.aggregate(sums, F.lit(0.0), lambda a, s: a + s * s) - squares)
    return F.when(F.size(weights) == 0, w0).otherwise(w0 + lin + pair)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def cold_start_scores(facets: DataFrame, factors: DataFrame, listings: DataFrame) -> DataFrame:
    """Score every listing from its own facet features with a saved model table.

    ``factors`` is (feature_class, feature_type, feature_category, weight,
    factors); the bias row gives the intercept.  Facet values the model does
    not know are dropped; a listing with none scores sigmoid(w0).  The
    parameter table has one row per model feature, a fixed size that does not
    grow with the catalogue, so it is broadcast.
    """
    bias_row = factors.where(F.col("feature_class") == "bias").select("weight").first()
    w0 = F.lit(float(bias_row[0]) if bias_row else 0.0)
    params = factors.where(F.col("feature_class") == "listing").select(
        F.col("feature_type").alias("metadata_type"),
        F.col("feature_category").alias("metadata_value"),
        "weight",
        F.col("factors").alias("v"),
    )
    known = facets.join(F.broadcast(params), ["metadata_type", "metadata_value"])
    per = known.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.collect_list("weight").alias("ws"),
        F.collect_list("v").alias("vs"),
    )
    all_ids = listings.select("listing_id").join(per, "listing_id", "left")
    margin = F.when(
        F.col("ws").isNull(), w0
    ).otherwise(fm_margin(w0, F.col("ws"), F.col("vs")))
    return all_ids.select(
        "listing_id",
        F.coalesce(F.col("n_features"), F.lit(0)).cast("int").alias("n_features"),
        margin.alias("margin"),
    ).withColumn("y_prob", sigmoid(F.col("margin")))


def pr_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall at each distinct score, descending.

    Point 0 has threshold NULL, recall 0 and the first threshold's
    precision; point i >= 1 takes every row with score >= its threshold.
    Recall is NULL when there are no positives.  Rows are first reduced to
    one per distinct score, and the running totals are computed per range
    partition with an offsets table, not in one task.
    """
    per = scored.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"), F.count(F.lit(1)).alias("n")
    )
    ordered = (
        ordered_partitions(per, [F.col("threshold").desc()])
        .withColumn("_desc", -F.col("threshold"))
    )
    ordered = reliable_checkpoint(ordered)
    run = chunked_sequence(ordered, [], "_pid", ["_desc"], index="point", sums_before=["pos", "n"])
    total_pos = per.agg(F.sum("pos")).first()[0] or 0
    cum_pos = F.col("sum_before_pos") + F.col("pos")
    cum_n = F.col("sum_before_n") + F.col("n")
    recall = F.lit(None).cast("double") if total_pos == 0 else cum_pos / F.lit(float(total_pos))
    points = run.select(
        F.col("point").cast("int").alias("point"),
        F.col("threshold").cast("double"),
        recall.alias("recall"),
        (cum_pos / cum_n).alias("precision"),
    )
    first = points.where(F.col("point") == 1).select(
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("recall").isNotNull(), F.lit(0.0)).alias("recall"),
        "precision",
    )
    return first.unionByName(points)


def pr_auc(curve: DataFrame) -> DataFrame:
    """Trapezoid area under a ``pr_curve``: one row, ``pr_auc``.

    Consecutive points are paired with an equi-join on point number.
    """
    prev = curve.select(
        (F.col("point") + 1).alias("point"),
        F.col("recall").alias("r0"),
        F.col("precision").alias("p0"),
    )
    steps = curve.join(prev, "point")
    area = (F.col("recall") - F.col("r0")) * (F.col("precision") + F.col("p0")) / F.lit(2.0)
    return steps.agg(F.sum(area).alias("pr_auc"))
