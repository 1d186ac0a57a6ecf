"""Laws of the jobs whose output is not fixed row for row, and brute-force
checks of the pruned and chunked plans on small invented tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lodgerank.functions.sequencing import chunked_sequence, dense_index
from lodgerank.operators import catalogue, cohorts, examples, features, similarity, stats
from lodgerank.plans import queries
from lodgerank.sources import tables

ITEM_SCHEMA = (
    "listing_id bigint, host_is_superhost int, neighbourhood_group string, "
    "accommodates int, price double, review_scores_rating double"
)


def _random_catalogue(n: int, seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        lid = 1000 + 7 * i + rnd.randrange(5)
        if i % 9 == 1 and rows:
            # an exact clone of the previous listing
            rows.append((lid,) + rows[-1][1:])
            continue
        rows.append(
            (
                lid,
                rnd.choice([0, 1, None]),
                rnd.choice(["a", "b", " a ", "A", None, "c"]),
                rnd.choice([None, 0, 1, 2, 2, 3, 4, 12, 16]),
                rnd.choice([None, -5.0, 0.0, 99.99, round(rnd.uniform(20, 400), 2), 9500.0]),
                rnd.choice([None, 4.5, 4.9, 5.0, 5.01, round(rnd.uniform(1, 5), 2), 87.0]),
            )
        )
    return rows


def _brute_force(rows, k):
    df = pd.DataFrame(rows, columns=["id", "sh", "a", "c", "p", "r"])
    rng = {c: (df[c].max() - df[c].min()) for c in ["c", "p", "r"]}
    out = []
    for x in df.itertuples():
        scored = []
        for y in df.itertuples():
            if x.id == y.id:
                continue
            sh = 1 if (x.sh == x.sh and y.sh == y.sh and x.sh is not None and x.sh == y.sh) else 0
            ar = 1 if (x.a is not None and y.a is not None and x.a == y.a) else 0
            total = 0.20 * sh + 0.25 * ar
            for c, w in [("c", 0.10), ("p", 0.35), ("r", 0.10)]:
                a, b = getattr(x, c), getattr(y, c)
                if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (
                    isinstance(b, float) and math.isnan(b)
                ):
                    total = None
                    break
                total += w * (1.0 if rng[c] == 0 else 1 - abs(a - b) / rng[c])
            key = (1, 0.0) if total is None else (0, -round(total, 9))
            scored.append((key, y.id))
        scored.sort()
        out += [(x.id, yid, rank + 1) for rank, (_, yid) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("n,k", [(60, 5), (240, 20)])
def test_top_k_equals_brute_force(spark, n, k):
    rows = _random_catalogue(n, seed=n)
    got = similarity.top_k_similar(spark.createDataFrame(rows, ITEM_SCHEMA), k=k)
    got = sorted(tuple(r) for r in got.select("listing_id_x", "listing_id_y", "similarity_rank").collect())
    assert got == _brute_force(rows, k)


def test_top_k_same_rows_under_any_partitioning(spark, data_root):
    listings = tables.listings(spark, f"{data_root}/sf0.001")
    a = similarity.top_k_similar(listings, k=10)
    b = similarity.top_k_similar(listings.repartition(13), k=10)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_chunked_sequence_equals_plain_window(spark):
    rnd = random.Random(3)
    rows = [(1 if i % 3 == 0 else rnd.randrange(2, 40), i, rnd.randrange(10), rnd.choice([None, 1.5, 2.0, 7.0]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, o long, chunk long, v double")
    # chunk must not decrease along the order: derive it from the order key
    df = df.withColumn("chunk", F.floor(F.col("o") / 97))
    got = chunked_sequence(df, ["g"], "chunk", ["o"], index="n", previous=["v"], following=["o"],
                           sums_before=["v"], first=["v"])
    w = Window.partitionBy("g").orderBy("o")
    want = df.select(
        "g", "o",
        F.row_number().over(w).alias("n"),
        F.lag("v").over(w).alias("prev_v"),
        F.lead("o").over(w).alias("next_o"),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("sum_before_v"),
        F.coalesce(F.sum(F.col("v").isNull().cast("long")).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("nulls_before_v"),
        F.first("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("first_v"),
    )
    cols = ["g", "o", "n", "prev_v", "next_o", "sum_before_v", "nulls_before_v", "first_v"]
    a = got.select(*cols).toPandas().sort_values(["g", "o"]).reset_index(drop=True)
    b = want.select(*cols).toPandas().sort_values(["g", "o"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


@pytest.mark.parametrize("parts", [1, 7])
def test_dense_index_has_no_gaps(spark, parts):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("x")).repartition(parts)
    out = dense_index(df, ["x"], "rid").toPandas().sort_values("x")
    assert list(out.rid) == list(range(1, 5001))


@pytest.fixture(scope="module")
def small(spark, data_root):
    d = f"{data_root}/sf0.01"
    listings = tables.listings(spark, d)
    log = queries._log(spark, d).cache()
    return d, listings, log, examples.positive_examples(log).cache()


def test_negative_quota_and_exclusions(small):
    _, listings, _, pos = small
    neg = examples.sample_negatives(pos, listings, 2, seed=11).cache()
    n_list = listings.count()
    per = pos.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("listing_id").alias("e"))
    got = neg.groupBy("user_id").agg(F.count("*").alias("m"), F.countDistinct("listing_id").alias("d"))
    j = per.join(got, "user_id", "left").toPandas()
    want = np.minimum(2 * j.n, n_list - j.e)
    assert (j.m.fillna(0) == want).all()
    assert (j.m == j.d).all()
    clash = neg.join(pos.select("user_id", "listing_id"), ["user_id", "listing_id"])
    assert clash.count() == 0


def test_negatives_repeatable_under_repartitioning(small):
    _, listings, _, pos = small
    a = examples.sample_negatives(pos, listings, 2, seed=5)
    b = examples.sample_negatives(pos.repartition(11), listings.repartition(3), 2, seed=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_negatives_roughly_uniform(small):
    _, listings, _, pos = small
    neg = examples.sample_negatives(pos, listings, 2, seed=3)
    counts = neg.groupBy("listing_id").count().toPandas()["count"]
    n_list = listings.count()
    mean = neg.count() / n_list
    # no listing is drawn more than a few times its fair share
    assert counts.max() < 6 * mean


def test_ring_neighbours_are_not_drawn_together(spark):
    n, guests, quota = 1000, 400, 10
    listings = spark.range(n).select(F.col("id").alias("listing_id"))
    ring, size = examples.listing_ring(listings, 7, "ring")
    wanted = spark.range(guests).select(F.col("id").alias("user_id"), F.lit(quota).alias("quota"), F.lit(0).alias("extra"))
    drawn = examples.draw_from_ring(wanted, ring, size, 7, "start").join(ring, "listing_id").toPandas()
    assert len(drawn.drop_duplicates(["user_id", "pos"])) == guests * quota
    together = sum(len(set(p) & {(x + 1) % n for x in p}) for _, p in drawn.groupby("user_id").pos)
    assert together < 3 * guests * quota * (quota - 1) / (n - 1)


def test_borrowed_context_is_a_positive_snapshot(small):
    _, listings, _, pos = small
    neg = examples.sample_negatives(pos, listings, 2, seed=2)
    ctx = examples.borrow_context(neg, pos, seed=2)
    assert ctx.count() == neg.count()
    snap = pos.select("user_id", "frequency", "recency", "monetary").alias("p")
    cond = [F.col(f"c.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ["user_id", "frequency", "recency", "monetary"]]
    bad = ctx.alias("c").join(snap, cond, "left_anti")
    assert bad.count() == 0


def test_scoring_candidates_distinct_and_full(small):
    _, listings, log, _ = small
    rfm = examples.latest_rfm(log)
    cand = examples.scoring_candidates(rfm, listings, 99, seed=9)
    per = cand.groupBy("user_id").agg(F.count("*").alias("m"), F.countDistinct("listing_id").alias("d")).toPandas()
    assert (per.m == 99).all() and (per.d == 99).all()
    assert len(per) == rfm.count()


def test_split_fraction_and_repeatability(small):
    _, _, _, pos = small
    a = examples.split_examples(pos, ["user_id", "frequency"], (0.9, 0.1), seed=2195)
    n = pos.count()
    test_n = a.where("split = 'test'").count()
    assert abs(test_n - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    b = examples.split_examples(pos.repartition(5), ["user_id", "frequency"], (0.9, 0.1), seed=2195)
    assert a.exceptAll(b).count() == 0


def test_sample_listings_size(small):
    _, listings, _, _ = small
    s = catalogue.sample_listings(listings, 0.05, 2195).toPandas()
    n = listings.count()
    assert abs(len(s) - 0.05 * n) <= 4 * math.sqrt(0.0475 * n)
    assert list(s.sort_values("listing_id").sample_id) == list(range(1, len(s) + 1))


def test_listings_with_few_guests_have_small_exact_sketches(spark):
    nine = spark.range(180_000).selectExpr("id div 9 as listing_id", "id as user_id")
    assert [r[0] for r in stats.approx_distinct_guests(nine).select("guests").distinct().collect()] == [9]


def test_approx_distinct_error_bounds(small):
    d, listings, log, _ = small
    est = stats.approx_distinct_guests(log).toPandas().set_index("listing_id").guests
    exact = log.groupBy("listing_id").agg(F.countDistinct("user_id").alias("g")).toPandas().set_index("listing_id").g
    rel = (est - exact).abs() / exact
    assert rel.mean() <= 0.05
    small_ok = ((exact < 10) & ((est - exact).abs() <= 1)) | ((exact >= 10) & (rel <= 0.2))
    assert small_ok.all()


def _rank_ok(values: list, v, q: float) -> bool:
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(vals) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.001 * n + 1e-9


def test_gap_quantile_ranks(small):
    _, _, log, _ = small
    gaps = [r[0] for r in log.where("seq > 1").select("gap_days").collect()]
    for r in stats.booking_gap_quantiles(log).collect():
        assert _rank_ok(gaps, r.gap_days, r.quantile)


def test_rfm_quantile_ranks(small):
    _, _, log, _ = small
    rfm = examples.latest_rfm(log).cache()
    rows = stats.rfm_quantile_summary(rfm).collect()
    assert len({(r.measure, r.quantile) for r in rows}) == len(rows) == 12
    for r in rows:
        vals = [x[0] for x in rfm.select(r.measure).collect() if x[0] is not None]
        assert _rank_ok(vals, r.value, r.quantile)


def test_p98_bounds_ranks(small):
    _, _, _, pos = small
    row = cohorts.rfm_bounds_p98(pos).first()
    for c in ["recency", "frequency", "monetary"]:
        vals = [r[0] for r in pos.select(c).collect() if r[0] is not None]
        assert _rank_ok(vals, row[f"p98_{c}"], 0.98)


def test_clusters_are_nearest_to_their_means(small):
    _, _, _, pos = small
    clustered = cohorts.cluster_rfm(cohorts.scale_rfm(pos)).toPandas()
    feats = ["recency_scaled", "frequency_scaled", "monetary_scaled"]
    centres = clustered.groupby("cluster")[feats].mean()
    pts = clustered[feats].to_numpy()
    dist = ((pts[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    nearest = centres.index.to_numpy()[dist.argmin(axis=1)]
    assert (nearest == clustered.cluster.to_numpy()).mean() > 0.99
    again = cohorts.cluster_rfm(cohorts.scale_rfm(pos.repartition(7))).toPandas()
    merged = clustered.merge(again, on=["user_id", "frequency"])
    assert (merged.cluster_x == merged.cluster_y).all()


def test_assembled_rows_equal_encoded_long_table(spark, data_root):
    d = f"{data_root}/sf0.001"
    listings = tables.listings(spark, d)
    log = queries._log(spark, d)
    facets = catalogue.listing_facets(listings)
    ex = examples.training_examples(log, listings).withColumn("RFM_Cohort", F.lit(1))
    from lodgerank.operators import affinity

    snaps = affinity.snapshot_affinities(ex, log, facets)
    key = ["user_id", "listing_id", "label", "frequency"]
    long = features.stitch_features(
        features.rfm_features(features.rfm_bins(ex), key),
        features.affinity_features(affinity.example_affinities(ex, log, facets, snapshots=snaps), key),
        features.listing_features(ex, facets, key),
    )
    dictionary = features.feature_dictionary(long)
    a = features.sparse_rows(ex, features.encode_features(long, dictionary), key, 0).drop("num_features")
    b = features.assembled_rows(ex, snaps, facets, dictionary, key)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
