"""The best listings of the whole catalogue against scoring every pair."""

from __future__ import annotations

import math
import random

from lodgerank.operators.whole_catalogue import best_of_catalogue


def test_best_of_catalogue_equals_scoring_every_pair(spark):
    rng = random.Random(5)
    vector = lambda: [rng.uniform(-1, 1) for _ in range(3)]
    model = {("listing", t, v): (rng.uniform(-1, 1), vector()) for t in "ab" for v in "123"}
    model |= {("user_rfm", "recency", v): (rng.uniform(-1, 1), vector()) for v in ("low", "high")}
    model |= {("user_affinities", "a", v): (rng.uniform(-1, 1), vector()) for v in "12"}
    rows = [("bias", "bias", "bias", 0.3, [0.0] * 3)] + [(*k, *v) for k, v in model.items()]
    factors = spark.createDataFrame(rows, "feature_class string, feature_type string, feature_category string, weight double, factors array<double>")
    of_listing = {i: [("listing", t, rng.choice("1234")) for t in "ab"] for i in rng.sample(range(1000), 90)}  # 4 is unknown
    facets = [(i, t, v) for i, fs in of_listing.items() for _, t, v in fs]
    facets = spark.createDataFrame(facets, "listing_id bigint, metadata_type string, metadata_value string")
    listings = spark.createDataFrame([(i,) for i in of_listing], "listing_id bigint")
    of_guest = {
        u: [(("user_rfm", "recency", rng.choice(["low", "high", "none"])), 1.0)]
        + [(("user_affinities", "a", v), rng.random()) for v in "123" if rng.random() < 0.6]
        for u in range(40)
    } | {99: []}
    features = spark.createDataFrame(
        [(u, *k, x) for u, fs in of_guest.items() for k, x in fs],
        "user_id bigint, feature_class string, feature_type string, feature_category string, feature_value double",
    )
    guests = spark.createDataFrame([(u,) for u in of_guest], "user_id bigint")

    def score(pairs: list) -> float:
        known = [(*model[k], x) for k, x in pairs if k in model]
        margin = 0.3 + sum(w * x for w, _, x in known)
        for f in range(3):
            margin += (sum(v[f] * x for _, v, x in known) ** 2 - sum((v[f] * x) ** 2 for _, v, x in known)) / 2
        return round(1 / (1 + math.exp(-margin)), 9)

    want = set()
    for u, own in of_guest.items():
        ranked = sorted((-score(own + [(k, 1.0) for k in fs]), i) for i, fs in of_listing.items())
        want |= {(u, r, i, -s) for r, (s, i) in enumerate(ranked[:10], 1)}
    assert {tuple(r) for r in best_of_catalogue(guests, features, facets, listings, factors).collect()} == want
    few = best_of_catalogue(guests, features, facets, listings.limit(3), factors)
    assert few.count() == 3 * len(of_guest)
    assert best_of_catalogue(guests, features, facets, listings.limit(0), factors).count() == 0
    assert best_of_catalogue(guests.limit(0), features, facets, listings, factors).count() == 0
