"""Each guest's best listings out of the whole catalogue, by a factorization machine.

Scoring every guest with every listing would grow with both.  The model sees a
listing only through its facets, so listings with the same known facets score alike:
guests are scored with these classes, whose number depends on the model alone
(at most the combinations of its facet values).  A guest's ten best listings lie in
its ten best classes, and there among the ten lowest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgerank.operators.recommend import SCORE_DECIMALS, TOP_N

#: Scores that a task holds at once.
_SCORES = 4_000_000
_NONE = np.iinfo(np.int64).max


def listing_classes(facets: DataFrame, listings: DataFrame, known: DataFrame, n: int = TOP_N) -> DataFrame:
    """(positions, listing_ids): listings with the same known facets, their lowest
    ``n`` ids in order.  ``known`` is (feature_class, feature_type, feature_category,
    position), a row for each feature of the model."""
    of_listing = known.where("feature_class = 'listing'").select(
        F.col("feature_type").alias("metadata_type"), F.col("feature_category").alias("metadata_value"), "position"
    )
    found = facets.join(F.broadcast(of_listing), ["metadata_type", "metadata_value"])
    found = found.groupBy("listing_id").agg(F.sort_array(F.collect_list("position")).alias("positions"))
    every = listings.select("listing_id").join(found, "listing_id", "left")
    every = every.withColumn("positions", F.coalesce("positions", F.array().cast("array<int>")))
    order = F.row_number().over(Window.partitionBy("positions").orderBy("listing_id"))
    first = every.withColumn("_order", order).where(F.col("_order") <= n)
    return first.groupBy("positions").agg(F.sort_array(F.collect_list("listing_id")).alias("listing_ids"))


def best_of_catalogue(
    guests: DataFrame, features: DataFrame, facets: DataFrame, listings: DataFrame, factors: DataFrame, n: int = TOP_N
) -> DataFrame:
    """(user_id, rec_rank, listing_id, y_prob) for every row of ``guests``.

    ``features`` holds the guests' own feature rows (user_id, feature_class,
    feature_type, feature_category, feature_value) and ``factors`` the saved model;
    features that it does not know are dropped.  Listings rank by ``y_prob``, rounded
    to nine decimals, then by id; booked ones take part.
    """
    spark = guests.sparkSession
    model = factors.toPandas()  # a row for each feature of the model
    bias = float(model.loc[model.feature_class == "bias", "weight"].sum())
    model = model[model.feature_class != "bias"].reset_index(drop=True)
    weight = model["weight"].to_numpy(float)
    vectors = np.array(model["factors"].tolist(), float).reshape(len(model), -1)
    names = model[["feature_class", "feature_type", "feature_category"]].assign(position=range(len(model)))
    known = spark.createDataFrame(
        list(names.itertuples(index=False, name=None)),
        "feature_class string, feature_type string, feature_category string, position int",
    )

    classes = listing_classes(facets, listings, known, n).toPandas()
    ids = np.full((len(classes), n), _NONE)
    has = np.zeros((len(classes), len(model)))
    for row, (positions, members) in enumerate(zip(classes["positions"], classes["listing_ids"])):
        ids[row, : len(members)] = members
        has[row, positions] = 1
    order = np.argsort(ids[:, 0])  # so that a stable sort breaks ties by lowest id
    ids, has = ids[order], has[order]

    def parts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What rows of feature values add to a margin by themselves, and the vectors
        whose product is what two of them add together."""
        summed = x @ vectors
        return x @ weight + ((summed**2).sum(1) - (x**2) @ (vectors**2).sum(1)) / 2, summed

    class_part, class_vectors = parts(has)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = max(1, _SCORES // max(1, len(ids)))
        for batch in batches:
            for start in range(0, len(batch) if len(ids) else 0, size):
                part = batch.iloc[start : start + size]
                x = np.zeros((len(part), len(weight)))
                for row, (positions, values) in enumerate(zip(part["positions"], part["feature_values"])):
                    x[row, positions] = values
                own, summed = parts(x)
                margin = bias + own[:, None] + class_part + summed @ class_vectors.T
                score = np.round(1 / (1 + np.exp(-margin)), SCORE_DECIMALS)
                top = np.argsort(-score, axis=1, kind="stable")[:, :n]
                offered = ids[top].reshape(len(part), -1)
                scores = np.repeat(np.take_along_axis(score, top, 1), n, axis=1)
                scores[offered == _NONE] = -1
                chosen = np.lexsort((offered, -scores), axis=1)[:, :n]
                rows = pd.DataFrame(
                    {
                        "user_id": np.repeat(part["user_id"].to_numpy(), chosen.shape[1]),
                        "rec_rank": np.tile(np.arange(1, chosen.shape[1] + 1, dtype=np.int32), len(part)),
                        "listing_id": np.take_along_axis(offered, chosen, 1).ravel(),
                        "y_prob": np.take_along_axis(scores, chosen, 1).ravel(),
                    }
                )
                yield rows[rows["y_prob"] >= 0]

    columns = ["feature_class", "feature_type", "feature_category"]
    placed = features.join(F.broadcast(known), columns).groupBy("user_id").agg(
        F.collect_list(F.struct("position", F.coalesce("feature_value", F.lit(0.0)).alias("value"))).alias("own")
    )
    rows = guests.select("user_id").join(placed, "user_id", "left").select(
        "user_id",
        F.coalesce("own.position", F.array().cast("array<int>")).alias("positions"),
        F.coalesce("own.value", F.array().cast("array<double>")).alias("feature_values"),
    )
    return rows.mapInPandas(best, "user_id bigint, rec_rank int, listing_id bigint, y_prob double")
