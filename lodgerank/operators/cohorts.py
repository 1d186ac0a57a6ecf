"""RFM scaling, k-means cohorts and cohort numbering.

Examples are clustered on their weighted, min-max scaled recency, frequency
and monetary values; clusters are then renumbered into ordinal cohorts, 1
for the highest mean frequency.  Many example rows share one snapshot (all
negatives of a guest copy a positive's snapshot, all 99 candidates of a guest
share one), so k-means is fitted on the distinct scaled points weighted by
how many rows carry them: the same objective, far fewer rows.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RFM_COLUMNS = ["recency", "frequency", "monetary"]
# Clustering weights of the scaled recency, frequency and monetary values.
RFM_WEIGHTS = {"recency": 0.3, "frequency": 0.4, "monetary": 0.3}
N_COHORTS = 4
SEED = 2195
MAX_ROUNDS = 20
TOLERANCE = 1e-4
# Distinct points that one task of the fit holds, about.
POINTS_PER_TASK = 250_000


def rfm_bounds(examples: DataFrame) -> DataFrame:
    """One row: min and max of recency, frequency and monetary (nulls ignored)."""
    return examples.agg(
        F.min("recency").alias("min_recency"),
        F.max("recency").alias("max_recency"),
        F.min("frequency").alias("min_frequency"),
        F.max("frequency").alias("max_frequency"),
        F.min("monetary").alias("min_monetary"),
        F.max("monetary").alias("max_monetary"),
    )


def rfm_bounds_p98(examples: DataFrame, quantile: float = 0.98, accuracy: int = 10000) -> DataFrame:
    """One row: exact minimum and approximate ``quantile`` of each RFM column.

    ``percentile_approx`` merges fixed-size sketches, so the rank error is
    at most n / accuracy whatever the row count.
    """
    return examples.agg(
        F.min("recency").alias("min_recency"),
        F.percentile_approx("recency", quantile, accuracy).alias("p98_recency"),
        F.min("frequency").alias("min_frequency"),
        F.percentile_approx("frequency", quantile, accuracy).alias("p98_frequency"),
        F.min("monetary").alias("min_monetary"),
        F.percentile_approx("monetary", quantile, accuracy).alias("p98_monetary"),
    )


def scale_rfm(examples: DataFrame, bounds: DataFrame | None = None, weights: dict | None = None) -> DataFrame:
    """Add ``<c>_scaled`` = weight * (min(x, upper) - lower) / (upper - lower).

    ``bounds`` is a one-row frame like ``rfm_bounds`` (default: the bounds of
    ``examples``); its values are read on the driver.  A zero range or a NULL
    value scales to 0.0.
    """
    weights = weights or RFM_WEIGHTS
    b = (bounds if bounds is not None else rfm_bounds(examples)).first()
    cols = []
    for c in RFM_COLUMNS:
        lo = b[f"min_{c}"]
        hi = b[f"max_{c}"] if f"max_{c}" in b.asDict() else b[f"p98_{c}"]
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            scaled = F.lit(0.0)
        else:
            # least() skips NULLs, so test for a missing value first.
            capped = F.least(x, F.lit(float(hi)))
            scaled = F.when(x.isNull(), F.lit(0.0)).otherwise(
                F.lit(weights[c]) * (capped - F.lit(float(lo))) / F.lit(float(hi - lo))
            )
        cols.append(scaled.alias(f"{c}_scaled"))
    return examples.select("*", *cols)


def cluster_rfm(
    scaled: DataFrame,
    k: int = N_COHORTS,
    seed: int = SEED,
    max_rounds: int = MAX_ROUNDS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``cluster`` (0..k-1) by k-means on the three scaled columns.

    The fit runs on the distinct scaled points with their row counts as
    weights, laid out in a fixed partitioning and order, so the same seed
    and rows give the same clusters however the input was partitioned.
    """
    feats = [f"{c}_scaled" for c in RFM_COLUMNS]
    distinct = scaled.groupBy(*feats).agg(F.count(F.lit(1)).cast("double").alias("weight")).persist()
    tasks = max(8, distinct.count() // POINTS_PER_TASK)
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    points = assembler.transform(distinct.repartition(tasks, *feats).sortWithinPartitions(*feats)).persist()
    model = KMeans(
        k=k,
        seed=seed,
        maxIter=max_rounds,
        tol=tolerance,
        weightCol="weight",
        featuresCol="features",
        predictionCol="cluster",
    ).fit(points)
    points.unpersist()
    distinct.unpersist()
    labelled = model.transform(assembler.transform(scaled))
    return labelled.drop("features").withColumn("cluster", F.col("cluster").cast("int"))


def cohort_profile(clustered: DataFrame) -> DataFrame:
    """Per cluster: mean, min and max frequency, row count and cohort.

    Cohort 1 is the cluster with the highest mean frequency, ties by cluster
    id.  The numbering window runs over one row per cluster.
    """
    prof = clustered.groupBy("cluster").agg(
        F.avg("frequency").alias("avg_frequency"),
        F.min("frequency").cast("int").alias("min_frequency"),
        F.max("frequency").cast("int").alias("max_frequency"),
        F.count(F.lit(1)).alias("num_rows"),
    )
    w = Window.orderBy(F.col("avg_frequency").desc(), F.col("cluster").asc())
    return prof.withColumn("cohort", F.row_number().over(w).cast("int"))


def assign_cohorts(clustered: DataFrame, profile: DataFrame) -> DataFrame:
    """Replace ``cluster`` with ``RFM_Cohort`` from the profile (k rows)."""
    mapping = F.broadcast(profile.select("cluster", F.col("cohort").alias("RFM_Cohort")))
    return clustered.join(mapping, "cluster").drop("cluster")


def rfm_cohorts(examples: DataFrame, k: int = N_COHORTS, seed: int = SEED) -> DataFrame:
    """Scale, cluster and number cohorts for one example set."""
    clustered = cluster_rfm(scale_rfm(examples), k, seed)
    profile = cohort_profile(clustered)
    return assign_cohorts(clustered, profile).drop(*[f"{c}_scaled" for c in RFM_COLUMNS])
